"""DuckDB subqueries shared by the ``*_SQL`` constants.

They reimplement the rules without using the library's code, so they can verify it independently.
"""

PIN_COLUMNS = (
    "category, index, unique_id, title, description, follower_count, tag_list, "
    "is_image_or_video, image_src, downloaded, save_location"
)
CURATED_COLUMNS = (
    "index, category, title, description, tag_list, follower_count, downloaded, "
    "is_image_or_video, image_src, save_location"
)
SOURCE_ORDER = (
    "index, unique_id, category, title, description, follower_count, tag_list, "
    "is_image_or_video, image_src, downloaded, save_location"
)
OLDEST_FIRST = "msg_ts, msg_partition, msg_offset, element_no"
NEWEST_FIRST = "msg_ts DESC, msg_partition DESC, msg_offset DESC, element_no DESC"
IS_DOCUMENT = r"regexp_full_match(object_key, 'consumer[^/]*\.json')"

_FIELDS = PIN_COLUMNS.split(", ")
_INTEGER_TYPES = {"index": "BIGINT", "downloaded": "INTEGER"}

FOLLOWERS = """TRY_CAST(CASE
    WHEN regexp_full_match(follower_count, '[0-9]+') THEN TRY_CAST(follower_count AS BIGINT)
    WHEN regexp_full_match(follower_count, ' *[+-]?[0-9]+ *[kM]')
    THEN TRY_CAST(left(follower_count, -1) AS INTEGER)::BIGINT
        * if(right(follower_count, 1) = 'k', 1000, 1000000)
    END AS INTEGER)"""

TAGS = """list_distinct([
    lower(trim(piece, ' '))
    FOR piece IN string_split(nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'), ',')
    IF trim(piece, ' ') <> ''])"""


def cleaned(pins: str) -> str:
    return f"""(SELECT * REPLACE (
        nullif(title, 'No Title Data Available') AS title,
        nullif(description, 'No description available Story format') AS description,
        nullif(tag_list, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e') AS tag_list,
        nullif(image_src, 'Image src error.') AS image_src,
        replace(save_location, 'Local save in ', '') AS save_location,
        CASE downloaded WHEN 1 THEN true WHEN 0 THEN false END AS downloaded,
        {FOLLOWERS} AS follower_count
    ) FROM {pins})"""


def with_document(relation: str, text_expr: str) -> str:
    """Add ``doc``: the text if strict JSON, else null. DuckDB accepts NaN and trailing commas."""
    masked_expr = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""(SELECT *, CASE
        WHEN json_valid({text_expr}) AND NOT regexp_matches({masked_expr}, '(?i),\s*[]}}]|nan|inf')
        THEN {text_expr} END AS doc
    FROM {relation})"""


def with_members(relation: str, record_col: str) -> str:
    """Add a record's keys, types and values, reversed, as ``names``, ``kinds`` and ``texts``."""
    return f"""(SELECT *,
        list_reverse(json_keys({record_col})) AS names,
        list_reverse(json_type({record_col}, '$.*')) AS kinds,
        list_reverse(json_extract_string({record_col}, '$.*')) AS texts
    FROM {relation})"""


def json_type_of(name: str) -> str:
    return f"kinds[list_position(names, '{name}')]"


def json_text_of(name: str) -> str:
    return f"texts[list_position(names, '{name}')]"


def elements(documents: str) -> str:
    """Unnest each ``doc`` into one row per record, with ``element_no`` and the record's members."""
    records = f"""(SELECT * EXCLUDE (items), unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INTEGER AS element_no
    FROM (
        SELECT *, if(json_type(doc) = 'OBJECT', [doc::JSON], json_extract(doc, '$[*]')) AS items
        FROM {documents}
    ) WHERE len([1 FOR x IN items IF json_type(x) NOT IN ('OBJECT', 'NULL')]) = 0)"""
    return with_members(records, "item")


def _decode_field_sql(name: str) -> str:
    if name not in _INTEGER_TYPES:
        return f"{json_text_of(name)} AS {name}"
    cast_expr = f"TRY_CAST({json_text_of(name)} AS {_INTEGER_TYPES[name]})"
    return f"CASE WHEN {json_type_of(name)} IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END AS {name}"


def _convert_field_sql(name: str) -> str:
    type_expr = json_type_of(name)
    text_expr = json_text_of(name)
    if name not in _INTEGER_TYPES:
        return f"""CASE WHEN {type_expr} = 'BOOLEAN' THEN if({text_expr} = 'true', 'True', 'False')
            WHEN {type_expr} NOT IN ('ARRAY', 'OBJECT') THEN {text_expr} END AS {name}"""
    return f"""TRY_CAST(CASE
        WHEN {type_expr} = 'BOOLEAN' THEN ({text_expr} = 'true')::HUGEINT
        WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text_expr} AS HUGEINT)
        WHEN {type_expr} = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST({text_expr} AS DOUBLE)) AS HUGEINT)
        END AS {_INTEGER_TYPES[name]}) AS {name}"""


def _field_error_sql(name: str) -> str:
    return f"""{{'field_name': '{name}', 'reason': CASE
        WHEN {name} IS NOT NULL THEN NULL
        WHEN {json_type_of(name)} IS NULL THEN 'missing'
        WHEN {json_type_of(name)} = 'NULL' THEN 'null'
        WHEN {json_type_of(name)} IN ('ARRAY', 'OBJECT') THEN 'nested'
        ELSE 'not_integer' END}}"""


def with_validation(requests: str) -> str:
    """Add the converted fields, ``faults`` and ``status`` to requests from ``with_members``."""
    return f"""(SELECT *,
        [f FOR f IN [{", ".join(map(_field_error_sql, sorted(_FIELDS)))}] IF f.reason IS NOT NULL] AS faults,
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
            WHEN len(faults) > 0 THEN 'invalid' ELSE 'accepted' END AS status
    FROM (SELECT *, {", ".join(map(_convert_field_sql, _FIELDS))} FROM {requests}))"""


_DECODED_COLUMNS = ", ".join(map(_decode_field_sql, _FIELDS))

SOURCE = f"(SELECT {PIN_COLUMNS} FROM (SELECT *, pin_index AS index FROM pin_source))"
PIN_TAGS = f"""(
    SELECT DISTINCT unique_id, unnest({TAGS}) AS tag FROM pin_source WHERE unique_id IS NOT NULL)"""

REQUESTS = with_validation(with_members(with_document("pin_requests", "body"), "doc"))
ACCEPTED_REQUESTS = f"""(
    SELECT request_id, received_at, {PIN_COLUMNS} FROM {REQUESTS} WHERE status = 'accepted')"""

MESSAGES = with_document("pin_messages", "try(decode(msg_value))")
TOPIC_RECORDS = f"""(
    SELECT msg_partition, msg_offset, element_no, msg_ts, {_DECODED_COLUMNS} FROM {elements(MESSAGES)})"""
POSTINGS = f"(SELECT * FROM {TOPIC_RECORDS} WHERE unique_id IS NOT NULL)"

ARCHIVE_ELEMENTS = elements(with_document("pin_archive", "body"))
ARCHIVE_RECORDS = f"""(
    SELECT object_key, element_no, modified_at, {_DECODED_COLUMNS} FROM {ARCHIVE_ELEMENTS})"""
