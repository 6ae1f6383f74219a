"""Evaluate whether fingerprints distinguish a document's revision from an adjacent document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creektally.llm.columns import long_array, range_index, utf8
from creektally.llm.winnowing import jaccard_similarity, with_fingerprint


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, plus the ``next_text`` in descending id order.

    The order wraps around, so a single document is paired with itself. Null text is treated as
    empty, null ids sort as the smallest, and ties are broken by a hash of the text. Other columns
    are dropped. Texts are shuffled once, range-partitioned by id.
    """
    keyed = documents.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(2**63))).alias("place"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    block_window = Window.partitionBy("block").orderBy(
        "guest", F.desc("place"), F.xxhash64("text")
    )
    paired = _assign_range_blocks(keyed).withColumn(
        "next_text", F.lead("text").over(block_window)
    )
    return paired.filter("NOT guest").select("doc_id", "text", "next_text")


def compare_revisions(df: DataFrame) -> DataFrame:
    """Compute the similarity of ``text`` to ``edited`` and to ``next_text`` for each ``doc_id``.

    Both output fingerprints are digests of their hashes and positions, so identical texts have
    identical fingerprints. Null texts are treated as empty, rows are processed independently, and
    other columns are dropped.
    """
    fingerprinted = with_fingerprint(
        df,
        fingerprint="text",
        edited_fingerprint="edited",
        next_fingerprint="next_text",
    )
    return fingerprinted.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(utf8("edited"), 256).alias("edited_sha256"),
        _digest_fingerprint("fingerprint").alias("fingerprint"),
        _digest_fingerprint("edited_fingerprint").alias("edited_fingerprint"),
        jaccard_similarity("fingerprint", "edited_fingerprint").alias("near_edited"),
        jaccard_similarity("fingerprint", "next_fingerprint").alias("near_next"),
        F.array_size("fingerprint.hashes").alias("n_hashes"),
    )


def _assign_range_blocks(documents: DataFrame) -> DataFrame:
    """Range-partition by id, adding the next range's first document as a ``guest`` boundary row."""
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [block / n_partitions for block in range(n_partitions)]
    approx_bounds = documents.agg(
        F.percentile_approx("place", quantiles, 100 * n_partitions)
    ).first()[0] or [0]
    grouped = documents.groupBy(
        range_index(F.col("place"), approx_bounds).alias("block")
    )
    ranges = sorted(
        row[1:] for row in grouped.agg(F.min("place"), F.max("place")).collect()
    )
    lower_bounds, upper_bounds = zip(*ranges or [(0, 0)])

    block = F.col("block")
    bucketed = documents.withColumn("block", range_index(F.col("place"), lower_bounds))
    boundary_rows = (
        bucketed.filter(F.col("place") == long_array(upper_bounds)[block])
        .groupBy(((block + 1) % len(lower_bounds)).alias("block"))
        .agg(
            F.min_by("text", F.xxhash64("text")).alias("text"),
            F.lit(True).alias("guest"),
        )
    )
    combined = bucketed.withColumn("guest", F.lit(False)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return combined.repartitionById(len(lower_bounds), "block")


def _digest_fingerprint(column: str) -> Column:
    hash_halves = (F.xxhash64(F.lit(seed), column) for seed in range(2))
    return F.format_string("%016x%016x", *hash_halves)
