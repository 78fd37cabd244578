"""The trie of all conversation prefixes, with what caching them would save.

A node stands for a distinct sequence of first turns. Turns are named by digests and laid out in
columns, ``width`` turns in a row; one ``GROUP BY ROLLUP`` over these columns counts all prefixes
together. A longer conversation goes on in further rows, each grouped under the node at which the
row before ended, so one pass serves conversations of any length. Sums over subtrees are a second
ROLLUP, over the nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

ROOT = b""
NAME_BYTES = 16
NO_ENDS = hashlib.sha256(b"").hexdigest()


def named_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``name`` (digest of role and text) and ``words`` of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    words = F.size(F.array_remove(F.split(text, "[ \t-\r]+"), "")).cast("long")
    return turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.substring(digest, 1, NAME_BYTES).alias("name"), words.alias("words"))


def below(node: bytes, names: list[bytes]) -> bytes:
    """The node that these turns lead to from ``node``."""
    return hashlib.sha256(node + b"".join(names)).digest()[:NAME_BYTES] if names else node


def turn_columns(turns: DataFrame, width: int) -> DataFrame:
    """Conversations in rows of ``width`` turns: ``t1`` ... hold the name and words of each.

    ``number`` counts the rows of a conversation, ``node`` is where the row before ended and ``above``
    where the one before that did. ``reach`` is the number of turns in the row, and one more if
    another row follows; otherwise ``end`` is the conversation's last node. Tasks read one turn
    at a time, so a conversation may be of any length.
    """
    turn = pa.struct([("name", pa.binary()), ("words", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("number", pa.int64()), ("above", pa.binary()), ("node", pa.binary()),
                        ("reach", pa.int64()), ("end", pa.binary()), *((f"t{i + 1}", turn) for i in range(width))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, number, above, node, row = None, 0, None, ROOT, []

        def finished(more: bool) -> dict:
            end = None if more else below(node, [t["name"] for t in row])
            return {"conv_id": conv, "number": number, "above": above, "node": node, "reach": len(row) + more, "end": end,
                    **{f"t{i + 1}": t for i, t in enumerate(row)}}

        for batch in batches:
            out = []
            for turn in batch.to_pylist():
                conv_id = turn.pop("conv_id")
                if conv_id != conv:
                    if conv is not None:
                        out.append(finished(False))
                    conv, number, above, node, row = conv_id, 0, None, ROOT, []
                if turn["name"] is None:
                    continue
                if len(row) == width:
                    out.append(finished(True))
                    number, above, node, row = number + 1, node, below(node, [t["name"] for t in row]), []
                row.append(turn)
            yield pa.RecordBatch.from_pylist(out, schema)
        if conv is not None:
            yield pa.RecordBatch.from_pylist([finished(False)], schema)

    columns = ", ".join(f"t{i + 1} struct<name: binary, words: long>" for i in range(width))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "name")
    return ordered.select("conv_id", "name", "words").mapInArrow(
        run, f"conv_id long, number long, above binary, node binary, reach long, end binary, {columns}")


def rollup(rows: DataFrame, width: int, totals: str) -> DataFrame:
    """``totals`` of every prefix of the turn columns, with ``level``, the number of turns in it.

    Level 0 is the node that the rows hang on.
    """
    turns = [f"t{i + 1}" for i in range(width)]
    filled = " + ".join(f"int({t} is not null)" for t in turns)
    return rows.sparkSession.sql(f"""
        SELECT number, above, node, {', '.join(turns)}, {width} - bit_count(grouping_id()) AS level, {totals}
        FROM {{rows}}
        GROUP BY number, above, node, ROLLUP({', '.join(turns)})""", rows=rows).filter(f"level = {filled}")


def node_name(width: int, level: Column) -> Column:
    """The digest of the first ``level`` turn columns, as :func:`below` gives it."""
    names = [F.when(level > i, F.col(f"t{i + 1}.name")).otherwise(F.lit(b"")) for i in range(width)]
    return F.when(level == 0, F.col("node")).otherwise(F.substring(F.unhex(F.sha2(F.concat("node", *names), 256)), 1, NAME_BYTES))


def with_rows_below(nodes: DataFrame, width: int) -> DataFrame:
    """Adds what hangs on each full row's last node, in all further rows, to its ``leaves`` and ``saved``.

    Totals climb 1, 2, 4, ... rows at a time, so the passes follow the logarithm of the longest conversation.
    """
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    rows = stored(nodes.groupBy("node", "above").agg(*sums), "trie-rows")
    while not rows.filter("above is not null").isEmpty():
        given = rows.filter("above is not null").groupBy(F.col("above").alias("node")).agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = rows.select(F.col("node").alias("above"), F.col("above").alias("next"))
        rows = stored(rows.join(given, "node", "left").join(higher, "above", "left").select(
            "node", F.col("next").alias("above"), F.expr("leaves + coalesce(more_leaves, 0)").alias("leaves"),
            F.expr("saved + coalesce(more_saved, 0)").alias("saved")), "trie-rows")
    given = rows.filter(F.col("node") != F.lit(ROOT)).select(
        F.col("node").alias("name"), F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
    return nodes.join(given, "name", "left").withColumns({
        "leaves": F.expr("leaves + coalesce(more_leaves, 0)"), "saved": F.expr("saved + coalesce(more_saved, 0)")})


def end_digests(ends: DataFrame) -> DataFrame:
    """``name``, ``ends_sha256``: SHA-256 of the ids ending at each node, ascending and joined by commas.

    Ids are first joined in sorted stretches, however many end at one node; a node's stretches then pass
    through one running digest.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [(name, [r[1] for r in ids]) for name, ids in groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda r: r[0])]
            yield pa.RecordBatch.from_pydict({
                "name": pa.array([name for name, _ in runs], pa.binary()), "first": pa.array([ids[0] for _, ids in runs], pa.int64()),
                "ids": pa.array([",".join(map(str, ids)) for _, ids in runs], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            out = []
            for name, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist()):
                if name == last:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    out.append((last, running.hexdigest()))
                last, running = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"name": pa.array([n for n, _ in out], pa.binary()), "ends_sha256": pa.array([d for _, d in out], pa.string())})
        if running:
            yield pa.RecordBatch.from_pydict({"name": pa.array([last], pa.binary()), "ends_sha256": [running.hexdigest()]})

    stretches = ends.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id").mapInArrow(
        join, "name binary, first long, ids string")
    return stretches.repartition("name").sortWithinPartitions("name", "first").select("name", "ids").mapInArrow(
        digest, "name binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = 8) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without any.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; ``conversations``, if given, lists further ``conv_id``
    that may have no turns. Returns, for each node: ``conv_id`` (the smallest that starts so), ``depth``,
    ``parent_conv_id`` (the parent's ``conv_id``, null for the root), ``n_convs`` (that start so), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (words that need no second
    reading if every prefix in its subtree is kept: ``n_convs - 1`` times the words of the last turn, summed) and
    ``ends_sha256`` (of the conversations that end there, ascending and joined by commas).

    Turns are ordered by ``turn``, nulls first, equal ones by a digest of their content; repeated rows are
    turns of their own. Null roles and texts are empty. Rows without a ``conv_id`` belong to no conversation.
    Without any conversation there is no root.
    """
    named = named_turns(turns)
    if conversations is not None:
        named = named.unionByName(conversations.filter("conv_id is not null").select(
            F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    rows = stored(turn_columns(named, width), "trie-turns")

    nodes = rollup(rows, width, "min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach")
    words = F.coalesce(*[F.col(f"t{i}.words") for i in range(width, 0, -1)], F.lit(0))
    nodes = stored(nodes.filter("level > 0 or number = 0").select(
        "*", node_name(width, F.col("level")).alias("name"),
        F.when(F.col("level") > 0, node_name(width, F.col("level") - 1)).alias("parent"),
        (F.col("number") * width + F.col("level")).alias("depth"), (F.col("reach") == F.col("level")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * words).alias("saved")), "trie-nodes")

    longer = not nodes.filter("number > 0").isEmpty()
    sums = rollup(with_rows_below(nodes, width) if longer else nodes, width, "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens")
    facts = [
        nodes.select("name", "parent", "depth", "conv_id", "n_convs"),
        nodes.filter("parent is not null").select(F.col("parent").alias("name"), F.lit(1).cast("long").alias("n_children")),
        sums.filter("level > 0 or number = 0").select(node_name(width, F.col("level")).alias("name"), "n_leaves", "saved_tokens"),
        end_digests(rows.filter("end is not null").select(F.col("end").alias("name"), "conv_id")),
    ]
    both = facts[0]
    for more in facts[1:]:
        both = both.unionByName(more, allowMissingColumns=True)
    largest = ["parent", "depth", "conv_id", "n_convs", "n_leaves", "saved_tokens", "ends_sha256"]
    trie = stored(both.groupBy("name").agg(F.sum("n_children").alias("n_children"), *[F.max(c).alias(c) for c in largest]), "trie")
    parents = trie.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
