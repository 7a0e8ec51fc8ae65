"""Exact copies of documents, found with a two-pass Bloom filter.

A corpus has far more single documents than copies, so shuffling every document to find
the copies wastes most of the work.  The first pass sets two bits of a Bloom filter for
each document and keeps the bits that were set more than once.  The second pass tests
every document: one with a bit that was set only once has no copy and passes straight
through.  Only the others are shuffled, and compared by their digests.

Everything here is a DataFrame expression, so it runs inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap, the fixed size that Spark's bitmap functions use.
BITMAP = 32_768
#: Filter bits for each row, and the most bitmaps (of 4 KB) that are broadcast.
BITS_PER_ROW, MOST_BITMAPS = 16, 1 << 15
#: Groups with a larger share of the rows than one in this many are joined by broadcast, not in one task.
MOST_LARGE_GROUPS = 100_000
MARKS = ("keep_id", "group_size", "kept")


def lower_ascii(text: Column) -> Column:
    """A text with A-Z in lower case and all else as it is."""
    upper = "".join(map(chr, range(65, 91)))
    # ``lower`` changes more than A-Z, but is far faster where there is nothing else to change.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in UTF-8 with A-Z in lower case, as 32 bytes; null counts as empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.unhex(F.sha2(lower_ascii(text).cast("binary"), 256))


def _places(digest: Column, bitmaps: int) -> tuple[Column, list[Column]]:
    """The bitmap of a digest, and the two bits in it."""
    spread = F.xxhash64(digest)
    return (F.pmod(F.shiftrightunsigned(spread, 30), F.lit(bitmaps)),
            [F.shiftrightunsigned(spread, shift).bitwiseAND(F.lit(BITMAP - 1)) for shift in (0, 15)])


def repeated_bits(rows: DataFrame, digest: str, bitmaps: int) -> DataFrame:
    """First pass: ``bitmap`` and ``bits``, those that more than one digest set."""
    bitmap, bits = _places(F.col(digest), bitmaps)
    repeated = (rows.select(F.explode(F.array(*[bitmap * BITMAP + bit for bit in bits])).alias("place"))
                .groupBy("place").agg(F.count(F.lit(1)).alias("times")).where("times > 1"))
    return (repeated.groupBy(F.shiftright("place", 15).alias("bitmap"))
            .agg(F.bitmap_construct_agg(F.col("place") % BITMAP).alias("bits")))


def _is_set(bits: str, bit: Column) -> Column:
    byte = F.substring(F.col(bits), F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1


def mark_copies(rows: DataFrame, key: str, digest: str, most_bitmaps: int = MOST_BITMAPS) -> DataFrame:
    """``rows`` with ``keep_id``, ``group_size`` and ``kept``.

    Rows with equal ``digest`` are copies; of each group the largest ``key`` stays.  Every
    row comes back once, with all its columns; columns of those three names are replaced.
    A null digest equals a null digest.  Where several copies share the largest key, all of
    them are kept, and a group whose keys are all null keeps every row: keys are meant to
    be unique.  An empty table stays empty.

    ``rows`` is read several times, so pass stored rows, or ones that are cheap to make.
    The filter takes at most ``most_bitmaps`` times 4 KB; where there are more rows than it
    can tell apart, more of them are shuffled, and the result is the same.  The ids to keep
    of large groups are broadcast, at most ``MOST_LARGE_GROUPS`` of them.
    """
    rows = rows.drop(*MARKS)
    digest_of = F.coalesce(F.col(f"`{digest}`"), F.lit(b""))
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("_row"),
                         F.col(f"`{key}`").alias("_key"), digest_of.alias("_digest"))
    n = packed.count()
    bitmaps = min(most_bitmaps, n * BITS_PER_ROW // BITMAP + 1)
    bitmap, bits = _places(F.col("_digest"), bitmaps)
    bloom = repeated_bits(packed, "_digest", bitmaps).checkpoint()
    tested = (packed.withColumn("bitmap", bitmap).join(F.broadcast(bloom), "bitmap", "left")
              .withColumn("_maybe", F.coalesce(_is_set("bits", bits[0]) & _is_set("bits", bits[1]), F.lit(False)))
              .drop("bitmap", "bits"))
    single = tested.where(~F.col("_maybe")).select(
        "_row", F.col("_key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = tested.where("_maybe")
    groups = (maybe.groupBy("_digest").agg(F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .checkpoint())
    is_large = F.col("group_size") > max(1000, n // MOST_LARGE_GROUPS)
    large = F.broadcast(groups.where(is_large))
    in_large = maybe.join(large, "_digest")
    in_small = maybe.join(large, "_digest", "left_anti").join(groups.where(~is_large), "_digest")
    marked = single.unionByName(in_large.unionByName(in_small).select("_row", "keep_id", "group_size"))
    return marked.select("_row.*", "keep_id", "group_size",
                         F.col(f"_row.`{key}`").eqNullSafe(F.col("keep_id")).alias("kept"))
