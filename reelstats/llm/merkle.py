"""A Merkle manifest of a dataset, and proofs that climb it.

Every row has a digest, its leaf.  The leaves of each source, in order of their keys, are
hashed in runs of ``RUN`` until one digest per source remains, its subroot; the subroots,
in order of their sources, are hashed likewise until one digest stands for the dataset,
the root.  With the root alone a reader can check any row: the digest of the row as it is
found, folded with its siblings on the way up, must give the root.

The levels are built once and stored as rows that name their parent.  A recursive query
then climbs from the leaves to the root.  The leaves of one run share all siblings but
those within the run, so they climb together, in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.joins import skew_aware_join
from reelstats.operators.ranking import global_ordinal

#: Neighbours that are hashed together.
RUN = 16
#: The last two digits of a node's id are its level.
LEVELS = 100
#: Spark ends a recursive query beyond this many rows; a climb has one for each run and level.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (run, node, folded, siblings, subroot) AS (
    SELECT run, run, folded, X'', CAST(NULL AS BINARY) FROM {starts}
    UNION ALL
    SELECT c.run, n.parent,
           CASE WHEN n.alone THEN c.folded
                ELSE transform(c.folded, d -> unhex(sha2(lower(hex(concat(n.before, d, n.after))), 256))) END,
           concat(c.siblings, n.before, n.after),
           coalesce(c.subroot, CASE WHEN n.is_subroot THEN n.digest END)
    FROM climb c JOIN {nodes} n ON c.node = n.node)
SELECT run, folded, siblings, subroot FROM climb WHERE node = {root}
"""


def row_digest(*fields: Column) -> Column:
    """SHA-256, as hex text, of the fields: ``-`` for a null, else length in bytes, colon, value."""
    texts = [field.cast("string") for field in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def _hex(value: Column | str) -> Column:
    return F.lower(F.hex(value))


def _hash(digests: Column) -> Column:
    """The digest of binary digests put together, which are hashed as hex text."""
    return F.unhex(F.sha2(_hex(digests).cast("binary"), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda so_far, one: F.concat(so_far, one))


def _around(digests: Column, at: Column) -> tuple[Column, Column]:
    """The digests before and after place ``at`` of a run."""
    return _joined(F.slice(digests, F.lit(1), at)), _joined(F.slice(digests, at + 2, F.lit(RUN)))


def _runs(nodes: DataFrame, level: int, *more: str) -> DataFrame:
    """Neighbouring nodes of each tree in runs, with the id of the node above them."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *more)))
    return (nodes.groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("run")).agg(members.alias("members"))
            .withColumn("parent", (F.col("tree") + F.col("run")) * LEVELS + level))


def _above(runs: DataFrame) -> DataFrame:
    """One node for each run; the only node of a tree goes up as it is."""
    digests = F.col("members.digest")
    return runs.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), F.col("parent").alias("node"),
                       F.when(F.col("size") == 1, digests[0]).otherwise(_hash(_joined(digests))).alias("digest"))


def _linked(runs: DataFrame, subroots: bool) -> DataFrame:
    """Each node of the runs with its parent and its siblings."""
    each = runs.select("parent", "size", F.col("members.digest").alias("digests"), F.posexplode("members").alias("at", "member"))
    before, after = _around(F.col("digests"), F.col("at"))
    return each.select("member.node", "parent", "member.digest", F.lit(subroots).alias("is_subroot"),
                       (F.col("size") == 1).alias("alone"), before.alias("before"), after.alias("after"))


def build_manifest(rows: DataFrame, key: str, source: str, leaf: str, found: str, folder: str) -> tuple[int, str] | None:
    """Hash the ``leaf`` digests up to the root; store ``leaves`` and ``levels`` below ``folder``.

    Returns the id and the digest of the root, or None for an empty table.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`")), F.lit("-")).alias("named"), F.col(f"`{source}`").alias("source"),
        F.col(f"`{key}`").alias("key"), F.unhex(F.col(f"`{leaf}`")).alias("digest"), F.unhex(F.col(f"`{found}`")).alias("found"))
    order = [F.col(c).asc_nulls_first() for c in ("source", "key", "digest", "found")]
    numbered = global_ordinal(leaves.checkpoint(), order, "number", "bigint")
    sources = numbered.groupBy("named").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    count, largest = sources.agg(F.count(F.lit(1)), F.max("size")).first()
    if not count:
        return None
    placed = skew_aware_join(numbered, sources, "named", spread_by=("number",)).withColumn("place", F.col("number") - F.col("tree"))
    _runs(placed, 0, "key", "found").write.parquet(f"{folder}/leaves")
    nodes = _above(rows.sparkSession.read.parquet(f"{folder}/leaves")).checkpoint()
    level, size, subroots = 1, -(-largest // RUN), False
    while True:
        if size == 1 and not subroots:
            nodes = (global_ordinal(nodes, [F.col("tree")], "rank", "bigint")
                     .select(F.lit(1).cast("long").alias("tree"), (F.col("rank") - 1).alias("place"),
                             F.lit(count).cast("long").alias("size"), "node", "digest"))
            size, subroots = count, True
        if size == 1:
            break
        runs = _runs(nodes, level, "node").checkpoint()
        _linked(runs, subroots and size == count).write.parquet(f"{folder}/levels/level={level}")
        nodes, size, level = _above(runs), -(-size // RUN), level + 1
    return tuple(nodes.select("node", _hex("digest")).first())


def prove_rows(rows: DataFrame, key: str, source: str, leaf: str, found: str, folder: str) -> DataFrame:
    """Build the manifest of ``rows`` below ``folder`` and check every row against its root.

    ``leaf`` is a row's digest when the manifest is made and ``found`` its digest as it is
    read again, both as hex text.  Returns one row for each of ``rows``: ``key``, ``leaf``,
    ``subroot``, ``root``, ``siblings`` (the digests that prove the row, level by level and
    left to right, as one text), ``folded_root`` and ``verified``.

    A null source is a source of its own and comes first, as null keys do within their
    source; rows with equal keys are ordered by their digests.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    root = build_manifest(rows, key, source, leaf, found, folder)
    if root is None:
        texts = [F.lit("").alias(name) for name in ("leaf", "subroot", "root", "siblings", "folded_root")]
        return rows.select(F.col(f"`{key}`"), *texts, F.lit(True).alias("verified")).limit(0)
    leaves, digests = spark.read.parquet(f"{folder}/leaves"), F.col("members.digest")
    folded = F.when(F.col("size") == 1, F.col("members.found")).otherwise(F.transform("members", lambda member, at: _hash(
        F.concat(_around(digests, at)[0], member["found"], _around(digests, at)[1]))))
    starts = leaves.select(F.col("parent").alias("run"), folded.alias("folded"))
    levels = "node long, parent long, digest binary, is_subroot boolean, alone boolean, before binary, after binary"
    # The root is above stored levels unless the leaves make a single run.
    nodes = spark.read.schema(levels).parquet(f"{folder}/levels") if root[0] % LEVELS else spark.createDataFrame([], levels)
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = spark.sql(CLIMB, starts=starts, nodes=nodes, root=root[0]).checkpoint()
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    each = (leaves.select(F.col("parent").alias("run"), digests.alias("digests"), F.posexplode("members").alias("at", "member"))
            .join(climbed, "run"))
    before, after = _around(F.col("digests"), F.col("at"))
    return each.select(
        F.col("member.key").alias(key), _hex("member.digest").alias("leaf"),
        F.coalesce(_hex("subroot"), F.lit(root[1])).alias("subroot"), F.lit(root[1]).alias("root"),
        _hex(F.concat(before, after, F.col("siblings"))).alias("siblings"),
        _hex(F.col("folded")[F.col("at")]).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
