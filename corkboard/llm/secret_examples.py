"""Synthetic training examples for the secret tagger, for corpora that have no labels.

Real secrets cannot be collected for training. Instead, random values in common secret formats and
hard negatives are rendered into statement templates and embedded in context from the corpus. All
values are synthetic.
"""

import base64
import string
import uuid
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from corkboard.llm.secret_features import KEY_PREFIXES

_SECRET_NAMES = (
    "password passwd pwd passphrase db_password smtp_pass secret client_secret token auth_token "
    "accessToken api_key apiKey x-api-key access_key secret_key private_key credentials"
).split()
_NON_SECRET_NAMES = (
    "host port user title color timeout region path mode level format username tokenizer "
    "max_tokens password_length label value"
).split()
_DIGEST_NAMES = (
    "commit sha256 md5 checksum digest request_id id uuid etag build_hash".split()
)
_WORDS = (
    "the a of and to is was for with this your new basic private key token secret password reset "
    "required summer dragon monkey river admin server missing expired internationalization"
).split()

# Statements that leak a secret. Two NUL characters delimit the secret's span.
_POSITIVE_TEMPLATES = (
    *["{secret_name}{assign}{quote}\0{key}\0{quote}"] * 4,
    *["{secret_name}{assign}{quote}\0{password}\0{quote}"] * 3,
    '"{secret_name}": "\0{key}\0",',
    '"{secret_name}": "\0{password}\0",',
    "Authorization: Bearer \0{key}\0",
    "Authorization: Basic \0{base64}\0",
    "Bearer \0{web_token}\0",
    "{word}://{word}:\0{password}\0@{word}.example.com:{number}/{word}",
    "--password \0{password}\0",
    "{word} password is \0{password}\0",
    "{word} {secret_name} is \0{key}\0",
    *["{quote}\0{prefixed}\0{quote}"] * 3,
    "{plain_name}{assign}{quote}\0{prefixed}\0{quote}",
    "\0{web_token}\0",
    "-----BEGIN {cipher}PRIVATE KEY-----\n\0{block}\0\n-----END {cipher}PRIVATE KEY-----",
)
_HARD_NEGATIVE_TEMPLATES = (
    "{digest_name}{assign}{quote}{hex}{quote}",
    "{digest_name}{assign}{quote}{uuid}{quote}",
    "{digest_name}{assign}{quote}{base64}{quote}",
    "{digest_name} {hex}",
    "{plain_name}{assign}{quote}{word}{number}{quote}",
    "{plain_name}{assign}{quote}{word}{quote}",
    '"{plain_name}": "{word}-{number}",',
    "{secret_name}{assign}{stand_in}",
    "{secret_name}{assign}{stand_in}",
    "{secret_name} = get_{word}({plain_name})",
    "{word} {secret_name} is {word} {word}",
    "{word} {secret_name} {word}. {word}",
    "{word}.{number}@mail{number}.example.com",
    "https://{word}.example.com:{number}/{word}/{number}?{plain_name}={word}",
    "+1 ({number}) 555-{number}",
    "{number}.{number}.{number}.{number}",
    "{digits}",
    "{uuid}",
    "{hex}",
    "{word}{marks} {word}{marks} {digits}{marks}",
    "-----BEGIN CERTIFICATE-----\n{block}\n-----END CERTIFICATE-----",
)
# A random value with a non-secret name is labelled a secret in config files, and an id elsewhere.
_UNNAMED_SECRET_TEMPLATE = "{plain_name}{assign}{quote}\0{random}\0{quote}"
_PLACEHOLDERS = (
    "None",
    "null",
    '""',
    '"[SECRET]"',
    "[SECRET]",
    '"xxxxxxxx"',
    "${DB_PASSWORD}",
)
_PLACEHOLDERS += (
    'os.environ["API_KEY"]',
    "<your-token>",
    "self.token",
    "********",
    "config.secret",
)


class Example(NamedTuple):
    """A short text with its secret spans, as (start, end) code point offsets, and its file path."""

    text: str
    spans: Sequence[tuple[int, int]]
    path: str | None = None


def generate_synthetic_examples(
    background: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples, sampling prose context from the secret-free ``background``."""
    rng = Random(seed)
    passages = [
        words for text in background if (words := text.replace("\0", " ").split())
    ]
    examples = []
    for _ in range(count):
        path = rng.choice(("notes.txt", "notes.txt", "settings.env", "main.py"))
        if rng.random() < 0.08:
            template = (
                _UNNAMED_SECRET_TEMPLATE
                if path == "settings.env"
                else _UNNAMED_SECRET_TEMPLATE.replace("\0", "")
            )
        else:
            template = rng.choice(
                rng.choice((_POSITIVE_TEMPLATES, _HARD_NEGATIVE_TEMPLATES))
            )
        left_context, right_context = (
            _sample_context(rng, passages, path) for _ in range(2)
        )
        separator = rng.choice("  \n") if path == "notes.txt" else "\n"
        parts = separator.join(
            [left_context, template.format_map(_LazyTemplateValues(rng)), right_context]
        ).split("\0")
        spans = [(len(parts[0]), len(parts[0]) + len(parts[1]))] if parts[1:] else []
        examples.append(Example("".join(parts), spans, path))
    return examples


def _sample_context(rng: Random, passages: Sequence[list[str]], path: str) -> str:
    if path != "notes.txt":
        return rng.choice(("", *_HARD_NEGATIVE_TEMPLATES[:-1])).format_map(
            _LazyTemplateValues(rng)
        )
    use_builtin_words = not passages or rng.random() < 0.2
    words = rng.choices(_WORDS, k=20) if use_builtin_words else rng.choice(passages)
    start = rng.randrange(len(words))
    return " ".join(words[start : start + rng.randrange(8)])[:50]


class _LazyTemplateValues(dict):
    """Generates and caches a random value for each template field on first access."""

    def __init__(self, rng: Random):
        super().__init__()
        self._random = rng

    def __missing__(self, field: str) -> str:
        self[field] = self._draw(field)
        return self[field]

    def _characters(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self._random.choices(
                alphabet, k=self._random.randint(min_length, max_length)
            )
        )

    def _draw(self, field: str) -> str:
        rng, choice = self._random, self._random.choice
        alphanumeric = string.ascii_letters + string.digits
        match field:
            case "secret_name":
                return choice((str, str, str.upper, str.capitalize))(
                    choice(_SECRET_NAMES)
                )
            case "plain_name":
                return choice((str, str, str.upper))(choice(_NON_SECRET_NAMES))
            case "digest_name":
                return choice(_DIGEST_NAMES)
            case "word":
                return choice(_WORDS)
            case "stand_in":
                return choice(_PLACEHOLDERS)
            case "assign":
                return choice(("=", " = ", ": "))
            case "quote":
                return choice(("", '"', "'"))
            case "cipher":
                return choice(("", "RSA ", "EC ", "OPENSSH "))
            case "marks":
                return choice("!#$%&*|") * rng.randint(1, 3)
            case "number":
                return self._characters(string.digits, 1, 4)
            case "digits":
                return self._characters(string.digits, 8, 19)
            case "hex":
                return rng.randbytes(choice((16, 20, 32))).hex()
            case "uuid":
                return str(uuid.UUID(bytes=rng.randbytes(16)))
            case "random":
                return self._characters(alphanumeric, 20, 48)
            case "base64":
                return base64.b64encode(rng.randbytes(rng.randint(16, 40))).decode()
            case "block":
                lines = base64.encodebytes(rng.randbytes(rng.randint(90, 400)))
                return lines.decode().strip()
            case "prefixed":
                prefix = choice(KEY_PREFIXES)
                if prefix.isupper():
                    return prefix + self._characters(
                        string.ascii_uppercase + "234567", 16, 16
                    )
                return prefix + self._characters(alphanumeric + "-", 20, 48)
            case "web_token":
                header, payload, signature = (
                    self._characters(alphanumeric + "_-", 20, 60) for _ in "123"
                )
                return f"eyJ{header}.eyJ{payload}.{signature}"
            case "key":
                return self._draw(
                    choice(("hex", "hex", "uuid", "random", "base64", "prefixed"))
                )
            case "password":
                password = choice((str, str.capitalize))(
                    choice(_WORDS) + choice(("", *_WORDS))
                )
                password += (
                    choice(("", "", "!", "#", "$"))
                    + self._draw("number")
                    + choice(("", "", "!"))
                )
                return choice((password, self._characters(alphanumeric, 8, 18)))
        raise KeyError(field)
