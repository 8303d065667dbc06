"""Match URLs against host and path rules with a sort-merge range join.

A rule's key is its host with the labels reversed, followed by its path. All keys with that prefix form one interval,
and any two intervals are nested or disjoint. Each URL produces one probe key for its host and one per parent domain.
Probes and interval endpoints are range-partitioned and sorted together, then a sweep line with a stack of open
intervals matches each probe to its innermost rule. Rules are never broadcast, so the rule set can be any size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
)

from blotter.functions.draws import is_drawn
from blotter.llm.corpus import ascii_lower

_OPENS, _PROBES, _CLOSES = 0, 1, 2
_SAMPLES_PER_RANGE = 64
_BOUNDARY_BYTES = 64
_RULE_MATCH_SCHEMA = (
    "page_id long, host string, path string, depth int, rule string, verdict string"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row of ``pages(page_id, url)``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it up
    to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule in ``rules(host, path, verdict)``
    matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host. Unmatched rows get a null ``rule`` and the ``default`` verdict.

    Rules with a null host or verdict are ignored, a null path matches every path, and ``block`` overrides ``allow``
    for duplicate rules. Rows with a null id are evaluated normally, duplicate rows are preserved, URL length is
    unlimited, and other columns are ignored.
    """
    intervals_df = _build_rule_intervals(rules)
    max_depth = intervals_df.agg(F.max("depth")).first()[0] or 1
    events_df = _build_lookup_keys(pages, max_depth).unionByName(
        intervals_df, allowMissingColumns=True
    )
    matches_df = _range_partition_events(events_df).mapInArrow(
        _sweep_match_rules, _RULE_MATCH_SCHEMA
    )

    match_priority = struct(length("rule"), "depth", "rule", "verdict")
    best_matches_df = matches_df.groupBy("page_id", "host", "path").agg(
        F.max(match_priority).alias("best"), count_if(col("depth") == 1).alias("n_rows")
    )
    return best_matches_df.withColumn(
        "copy", explode(sequence(lit(1), "n_rows"))
    ).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def _split_host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _build_match_key(host: Column) -> Column:
    """Join the reversed host and the path with ``?``, a safe delimiter because neither can contain it."""
    return concat(
        array_join(reverse(_split_host_labels(host)), "."), lit("?"), "path"
    ).cast("binary")


def _build_lookup_keys(pages: DataFrame, max_depth: int) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.select(
        col("page_id").cast("long"), ascii_lower(host).alias("host"), path.alias("path")
    )
    depths = explode(
        sequence(lit(1), least(size(_split_host_labels(col("host"))), lit(max_depth)))
    )
    return parsed_df.withColumn("depth", depths).withColumn(
        "key", _build_match_key(expr("substring_index(host, '.', -depth)"))
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Build a [``key``, ``end``) interval per distinct rule. 0xFF is a safe upper bound, as it never occurs in UTF-8."""
    host = col("host")
    grouped_rules = rules.dropna(subset=["host", "verdict"]).groupBy(
        ascii_lower(host).alias("host"), coalesce("path", lit("")).alias("path")
    )
    return grouped_rules.agg(F.max("verdict").alias("verdict")).select(
        _build_match_key(host).alias("key"),
        concat(_build_match_key(host), lit(b"\xff")).alias("end"),
        size(_split_host_labels(host)).alias("depth"),
        concat("host", "path").alias("rule"),
        "verdict",
    )


def _range_partition_events(events_df: DataFrame) -> DataFrame:
    """Range-partition and sort events by key, replicating each interval's endpoints to every partition it overlaps.

    A hot key that spans several partitions is distributed across all of them.
    """
    n_partitions = int(events_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _estimate_range_boundaries(events_df, n_partitions)

    def get_partition_id(key: Column, side: str) -> Column:
        @arrow_udf("long")
        def search(prefixes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(
                    boundaries, np.array(prefixes.to_pylist(), boundaries.dtype), side
                )
            )

        return search(substring(key, 1, _BOUNDARY_BYTES))

    is_probe = col("end").isNull()
    probe_partition = expr(
        "array(low + pmod(xxhash64(page_id, host, path), high - low + 1))"
    )
    return (
        events_df.withColumns(
            {
                "low": get_partition_id(col("key"), "left"),
                "high": get_partition_id(coalesce("end", "key"), "right"),
            }
        )
        .withColumn(
            "range",
            explode(when(is_probe, probe_partition).otherwise(sequence("low", "high"))),
        )
        .withColumn(
            "kind",
            explode(when(is_probe, lit([_PROBES])).otherwise(lit([_OPENS, _CLOSES]))),
        )
        .withColumn(
            "key", when(col("kind") == _CLOSES, col("end")).otherwise(col("key"))
        )
        .repartitionById(n_partitions, col("range").cast("int"))
        .sortWithinPartitions("key", "kind")
        .select("page_id", "host", "path", "depth", "rule", "verdict", "kind")
    )


def _estimate_range_boundaries(events_df: DataFrame, n_partitions: int) -> np.ndarray:
    """Return quantiles of sampled key prefixes. They affect only partition balance, never the result."""
    n_samples = _SAMPLES_PER_RANGE * n_partitions
    sample_df = events_df.filter(
        is_drawn(["page_id", "host", "key"], n_samples / max(events_df.count(), 1))
    )
    prefixes = (
        sample_df.select(substring("key", 1, _BOUNDARY_BYTES))
        .limit(2 * n_samples)
        .toArrow()
        .column(0)
    )
    sorted_prefixes = np.sort(
        np.array([b"", *prefixes.to_pylist()], f"S{_BOUNDARY_BYTES}")
    )
    return sorted_prefixes[
        np.arange(1, n_partitions) * len(sorted_prefixes) // n_partitions
    ]


def _sweep_match_rules(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match each probe to the innermost open rule. Unmatched probes are emitted only at depth 1 (one per input row)."""
    stack = [(None, None)]
    for batch in batches:
        is_probe = batch["kind"].to_numpy() == _PROBES
        active_rules = [stack[-1]]
        for event in (
            batch.filter(~is_probe).select(["kind", "rule", "verdict"]).to_pylist()
        ):
            if event["kind"] == _OPENS:
                stack.append((event["rule"], event["verdict"]))
            else:
                stack.pop()
            active_rules.append(stack[-1])
        probes = batch.filter(is_probe).select(["page_id", "host", "path", "depth"])
        for name, values in zip(("rule", "verdict"), zip(*active_rules)):
            probes = probes.append_column(
                name, pa.array(values, pa.string()).take(np.cumsum(~is_probe)[is_probe])
            )
        yield probes.filter(
            pc.or_(probes["rule"].is_valid(), pc.equal(probes["depth"], 1))
        )
