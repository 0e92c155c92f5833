import pytest
from pyspark.sql import functions as F

from layerwarden.llm.blocks import TextBlocks
from layerwarden.llm.substring_dedup import remove_repeated_passages
from layerwarden.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.texts import generate_prose
from tests.support import to_multiset, create_df

REPEATED_TEXT = generate_prose("piled", 60)
ROWS = [
    *[(1, REPEATED_TEXT)] * 300,
    *[(None, REPEATED_TEXT)] * 300,
    *[(2, "too short to repeat")] * 300,
    *[(3, None)] * 300,
    *[(4, "")] * 300,
    (5, f"{generate_prose('before', 20)} {REPEATED_TEXT}"),
    *((n, generate_prose(n, 50)) for n in range(6, 30)),
]


@pytest.fixture(scope="module")
def docs(spark):
    indexed_rows = [(*row, index) for index, row in enumerate(ROWS)]
    return create_df(spark, "doc_id bigint, text string, pile int", indexed_rows)


def test_duplicate_rows_do_not_skew_block_sizes(docs):
    blocks = TextBlocks(docs, "doc_id", "text", block_bytes=10_000)
    empty_df = docs.limit(0).select(F.lit(0).alias("block"))
    sizes_df = blocks.rewrite(
        lambda texts, _: [(b"", len(texts), [])] * len(texts), empty_df
    )
    row_count, max_block_size = sizes_df.agg(F.count("*"), F.max("length")).first()
    assert row_count == len(ROWS) and max_block_size < 10


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_results_with_duplicate_rows_are_independent_of_block_size(docs, remove):
    def run_dedup(block_bytes):
        deduped_df = remove(docs, block_bytes=block_bytes)
        return to_multiset(deduped_df.select(F.to_json(F.struct("*"))))

    assert run_dedup(10_000) == run_dedup(10_000_000)
