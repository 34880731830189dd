"""List the files of a feed with a digest of their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.sources.deliveries import Feed


def list_files(feed: Feed) -> DataFrame:
    """Return one row per file: file_id, object_key, delivered_at, size_bytes and digest.

    Within a feed, byte-identical files have equal digests. A plain file's digest combines the
    hashes of its numbered lines, so it can be computed in parallel.
    """
    if feed.is_archive:
        content_stats = {
            "size_bytes": F.octet_length("body").cast("bigint"),
            "digest": F.sha2("body", 256),
        }
        return feed.bodies().withColumns(content_stats).drop("body")
    seeded_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line", "ending"))
        for seed in range(2)
    ]
    digest = F.concat_ws(" ", *map(F.hex, seeded_hashes)).alias("digest")
    digests_df = feed.lines(F.isnotnull).rows.groupBy("file_id").agg(digest)
    files_df = feed.files.join(digests_df, "file_id", "left")
    return files_df.withColumn("digest", F.concat_ws(" ", "size_bytes", "digest"))
