"""A hash tree over a documents table, with a proof for every document.

Each document is a leaf.  Sixteen neighbours at a time are hashed together until one hash is left per source, and
then over the sources, until one is left for the table.  Whoever knows that root can check a single document
from the hashes beside its way up.

Every node first knows only its siblings and its parent.  Pointer jumping then joins the nodes with themselves:
each takes over what its furthest known ancestor knows, so the known distance doubles until all reach the root.
Only nodes above the leaves jump; the sixteen leaves below one share its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import stored
from tillflow.llm.tokens import with_offsets

FAN = 16
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: monotonically_increasing_id: the partition, then 33 bits that count its rows.
ROW_BITS = 33


def document_hash(**replaced: Column) -> Column:
    """The hash of a document's fields; ``replaced`` gives other values than the columns'.

    A null differs from an empty text, and no two lists of values give the same bytes.
    """
    texts = [replaced.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_hash(steps: Column) -> Column:
    """One hash of all siblings on a way up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings on its way up lead to."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


def _placed(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Store the rows in order and add ``place``, which counts from 0 over all of them."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    rows = stored(ordered, name).withColumn("part", F.shiftright("_row", ROW_BITS)).withColumn("_one", F.lit(1))
    return with_offsets(rows, "_one").withColumn("place", F.col("base") + F.col("_row").bitwiseAND((1 << ROW_BITS) - 1)).drop(
        "part", "base", "_row", "_one")


def _joined(hashes: str) -> str:
    return f"array_join({hashes}, '')"


#: What node i (from 0) of a run of ``h`` has before and after it.
BESIDE = f"named_struct('before', {_joined('slice(h, 1, i)')}, 'after', {_joined(f'slice(h, i + 2, {FAN})')})"


def _climb(nodes: DataFrame, most: int, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Hash runs of nodes until every tree has one: the links passed, the last nodes, the next level.

    ``nodes`` hold id, tree, pos, n (nodes of the tree), hash, subroot; ``most`` is the largest n.
    """
    links, tops = [], [nodes.where("n = 1")]
    while most > 1:
        runs = stored(nodes.where("n > 1").groupBy("tree", F.expr(f"pos div {FAN}").alias("pos")).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct(F.col("pos").alias("at"), "id", "hash", "subroot"))).alias("kids")), "tree_level")
        runs = runs.selectExpr("*", f"concat_ws('.', tree, {level + 1}, pos) as up", "kids.hash as h")
        links.append(runs.select("up", "h", F.posexplode("kids").alias("i", "kid")).selectExpr(
            "kid.id", "up", f"{level} as level", f"array({BESIDE}) as steps", "kid.subroot"))
        nodes = runs.selectExpr("up as id", "tree", "pos", f"(n + {FAN - 1}) div {FAN} as n", f"sha2({_joined('h')}, 256) as hash", "string(null) as subroot")
        tops.append(nodes.where("n = 1"))
        most, level = -(-most // FAN), level + 1
    done = tops[0]
    for more in tops[1:]:
        done = done.unionByName(more)
    return links, done, level


def _ways(links: list[DataFrame], root: str) -> DataFrame:
    """Per node (id, steps, subroot): all steps from it to ``root``."""
    ways = links[0]
    for more in links[1:]:
        ways = ways.unionByName(more)
    ways, known = stored(ways, "tree_links"), 1
    while known < len(links):
        # an ancestor that far up was hashed so many levels later; with few of them Spark broadcasts the table
        far = stored(ways.where(f"level > {known}"), "tree_ancestors").selectExpr("id as up", "up as next", "steps as more", "subroot as above")
        on = ways.where(F.col("up") != root).join(far, "up").selectExpr(
            "id", "next as up", "level", "concat(steps, more) as steps", "coalesce(subroot, above) as subroot")
        ways, known = stored(ways.where(F.col("up") == root).unionByName(on), "tree_ways"), 2 * known
    return ways.select("id", "steps", "subroot")


def merkle_proofs(docs: DataFrame, kept: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, leaf, steps, subroot, root and the columns in ``kept``, for every row of ``docs``.

    ``steps`` are the siblings (before, after) on the way from the leaf over its source's ``subroot`` to ``root``.
    Within a source, leaves stand in the order of doc_id, null first; rows that repeat a doc_id are leaves of
    their own, in the order of their hashes.  Sources follow their names' bytes, null first.  A source's only
    leaf is its subroot.  No rows give no proofs.
    """
    kept = kept or {}
    carried = [F.col(f"kept.{name}") for name in kept]
    leaves = _placed(
        docs.select("source", "doc_id", document_hash().alias("leaf"), F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in kept.items())).alias("kept")),
        ["source", "doc_id", "leaf"], "tree_leaves")
    sources = stored(leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("n")), "tree_sources")
    most = sources.agg(F.max("n")).first()[0]
    if most is None:
        nothing = leaves.selectExpr("doc_id", "leaf", "array(named_struct('before', '', 'after', '')) as steps", "'' as subroot", "'' as root", "kept")
        return nothing.select("doc_id", "leaf", "steps", "subroot", "root", *carried)
    placed = leaves.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    runs = stored(
        placed.groupBy("tree", F.expr(f"(place - tree) div {FAN}").alias("pos")).agg(
            F.max("n").alias("leaves"), F.array_sort(F.collect_list(F.struct("place", "doc_id", "leaf", "kept"))).alias("held")
        ).withColumn("id", F.concat_ws(".", "tree", F.lit(1), "pos")), "tree_runs")
    nodes = runs.selectExpr(
        "id", "tree", "pos", f"(leaves + {FAN - 1}) div {FAN} as n",
        f"if(leaves = 1, held[0].leaf, sha2({_joined('held.leaf')}, 256)) as hash", "string(null) as subroot")
    links, subroots, level = _climb(nodes, -(-most // FAN), 1)
    trees = sources.count()
    ordered = _placed(subroots.select("tree", "id", "hash"), ["tree"], "tree_subroots").selectExpr(
        "id", "-1L as tree", "place as pos", f"{trees}L as n", "hash", "hash as subroot")
    more, top, _ = _climb(ordered, trees, level)
    root = top.first()
    links += more
    if links:
        runs = runs.join(_ways(links, root["id"]), "id", "left")
    else:
        runs = runs.selectExpr("*", "null as steps", "string(null) as subroot")
    # the root itself has no way up, and the subroot of a single source is the root
    return runs.select("leaves", "steps", "subroot", F.expr("held.leaf").alias("h"), F.posexplode("held").alias("i", "doc")).select(
        "doc.doc_id", "doc.leaf",
        F.expr(f"concat(if(leaves = 1, array(), array({BESIDE})), coalesce(steps, array()))").alias("steps"),
        F.coalesce("subroot", F.lit(root["hash"])).alias("subroot"), F.lit(root["hash"]).alias("root"), "doc.kept",
    ).select("doc_id", "leaf", "steps", "subroot", "root", *carried)
