"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and
named by integers; adjacent names are then paired, the distinct pairs sorted
and named again, until one name is left for each text.  Equal texts get equal
names and different texts different ones, without any hash that could collide.

The first naming takes a text's length and its first and last bytes as one
block.  Where that name occurs once, the text already has an identity that no
other text shares; all other texts name all of their blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table
from wardline.operators.materialize import materialize

BLOCK_BYTES = 4096
EDGE_BYTES = 48
#: A key that more than one in so many rows have is frequent; there are always fewer such keys than this.
FREQUENT_SHARE = 1000


def join_counted(rows: DataFrame, counted: DataFrame, key: list[str], total: int) -> DataFrame:
    """Adds to ``rows`` (``total`` at most) the columns of ``counted``, which has one row a key and how many rows have it as ``n``.

    Rows of a frequent key are dealt over many tasks, and its row of
    ``counted`` is repeated for each, so a large group of copies is spread.
    """
    most = max(1, total // FREQUENT_SHARE)
    tasks = F.ceil(F.col("n") / most).cast("int")
    frequent = F.broadcast(counted.filter(F.col("n") > most).select(*key, tasks.alias("tasks")))
    dealt = rows.join(frequent, key, "left").withColumn("task", F.pmod(F.monotonically_increasing_id(), F.coalesce("tasks", F.lit(1))).cast("int")).drop("tasks")
    return dealt.join(counted.withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1))), [*key, "task"]).drop("task")


def name_distinct(rows: DataFrame, *cols: str) -> DataFrame:
    """The distinct values of ``cols`` with their number of rows ``n``, sorted across the cluster and named by integers in column ``name``."""
    # ranges follow the first bytes, so that the sample which sets their bounds stays small; a hash parts blocks that begin alike
    ranges = [r for c in cols for r in ([F.substring(c, 1, 32), F.xxhash64(c)] if dict(rows.dtypes)[c] == "binary" else [F.col(c)])]
    return rows.groupBy(*cols).agg(F.count("*").alias("n")).repartitionByRange(*ranges).sortWithinPartitions(*cols).withColumn("name", F.monotonically_increasing_id())


def text_identities(rows: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row, identity`` for rows of ``row`` (unique) and ``body`` (binary): two rows share an identity if their bodies are equal."""
    count = F.greatest(F.ceil(F.octet_length("body") / block_bytes), F.lit(1))
    blocks = rows.select("row", F.posexplode(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring("body", (i * block_bytes + 1).cast("int"), F.lit(block_bytes)))).alias("at", "block"))
    total = rows.agg(F.sum(count)).first()[0] or 0
    named = materialize(join_counted(blocks, name_distinct(blocks, "block"), ["block"], total).select("row", "at", "name"), "names")
    while (named.agg(F.max("at")).first()[0] or 0) > 0:
        left, right = (F.max(F.when(F.col("at") % 2 == k, F.col("name"))) for k in (0, 1))
        pairs = named.groupBy("row", F.floor(F.col("at") / 2).cast("int").alias("pair")).agg(left.alias("left"), F.coalesce(right, F.lit(-1)).alias("right"))
        named = materialize(join_counted(pairs, name_distinct(pairs, "left", "right"), ["left", "right"], total).select("row", F.col("pair").alias("at"), "name"), "names")
    return named.select("row", F.col("name").alias("identity"))


def mark_exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """One row for each row of the input, with what became of it.

    Returns the columns ``carry`` (all by default) as the struct ``doc``, and
    ``doc_id``, ``keep_id`` (id of the row that stays), ``group_size`` and
    ``kept``.  Of equal texts the row with the largest id stays; a null id
    counts as the smallest, and of rows that share id and text one stays.  A
    null text counts as empty, and empty texts equal one another.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    n = F.octet_length("body")
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), F.col(id_col).alias("doc_id"), body.alias("body"))
    edges = [n.alias("n_bytes"), F.substring("body", 1, EDGE_BYTES).alias("head"), F.substring("body", -EDGE_BYTES, EDGE_BYTES).alias("tail")]
    rows = rows.select("*", *edges)
    key = ["n_bytes", "head", "tail"]
    total = docs.count()
    seen = join_counted(rows, rows.groupBy(*key).agg(F.count("*").alias("n")), key, total)
    single = seen.filter("n = 1").select("doc", "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    shared = materialize(seen.filter("n > 1").select("doc", "doc_id", "body").withColumn("row", F.monotonically_increasing_id()), "shared")
    named = materialize(shared.select("doc_id", "row").join(text_identities(shared.select("row", "body")), "row"), "identities")
    groups = named.groupBy("identity").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n"))
    decided = join_counted(named, groups, ["identity"], total).select("row", F.col("keep.doc_id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("keep.row") == F.col("row")).alias("kept"))
    return single.unionByName(shared.select("doc", "doc_id", "row").join(decided, "row").drop("row"))


def drop_exact_duplicates(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows that stay, with the columns of the input."""
    return mark_exact_duplicates(docs, text, id_col).filter("kept").select("doc.*")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``documents``: the copy that stays, the size of its group and the text's SHA-256."""
    docs = read_table(spark, folder, "documents")
    hashed = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return mark_exact_duplicates(hashed, carry=["text_sha256"]).select("doc_id", "keep_id", "group_size", "kept", "doc.text_sha256")
