"""Test that texts are passed to Python workers in size-limited batches."""

import pyarrow as pa

from blotter.llm.corpus import map_texts
from tests.support import tuples


def test_map_texts_limits_batch_size_for_wide_rows(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "lpad(string(id), 10000, 'x') AS text"
    )
    assert max(tuples(map_texts(texts_df, get_batch_sizes, "size long"))) < (9 * 2**20,)
