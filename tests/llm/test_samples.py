from corkboard.llm.samples import collect_excerpts
from tests.llm.support import documents, with_clashing_columns


def test_excerpts_are_bounded_and_sampled_across_offsets(spark):
    text = "".join(map(chr, range(0x100, 0x164)))
    docs_df = documents(spark, [text] * 300)
    excerpts = collect_excerpts(docs_df, 200, 10).to_pylist()
    assert len(excerpts) == 200 and {len(excerpt.decode()) for excerpt in excerpts} == {
        10
    }
    assert {text.index(excerpt.decode()) // 10 for excerpt in excerpts} >= set(range(9))
    assert collect_excerpts(docs_df.repartition(5), 200, 10).to_pylist() == excerpts


def test_short_texts_are_not_truncated_and_nulls_become_empty(spark):
    docs_df = with_clashing_columns(documents(spark, [None, "", "short"]))
    assert sorted(collect_excerpts(docs_df, 5, 5).to_pylist()) == [b"", b"", b"short"]
