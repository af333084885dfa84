"""Format conversations as prefix trees, so that shared first turns are trained on once.

Conversations that begin with the same turn share sequences. A sequence holds
the tokens of every distinct turn once, depth first. Each token comes with its position
along its own conversation, and each turn with the intervals of the sequence that it
may attend to: the turns before it, not its neighbours in the sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopush.llm.byte_bpe import Vocabulary, gather
from geopush.llm.words import chunks

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of common chat templates; inside texts they are escaped.
CONTROL = re.compile(r"(<)(\\*)(?=\||/?s>)|(\[)(\\*)(?=/?INST\])")
ESCAPED = re.compile(r"(<)\\(\\*)(?=\||/?s>)|(\[)\\(\\*)(?=/?INST\])")
#: Conversations in one tree, about, when very many begin alike.
TREE_SIZE = 500
#: Tokens of one sequence, unless a single conversation has more.
MAX_TOKENS = 16_384

INTERVAL = "struct<start:int,end:int>"
SEQUENCES = (
    "ids array<int>, positions array<int>, turns array<struct<start:int,end:int,parent:int,loss:" + INTERVAL + ",ancestors:array<" + INTERVAL + ">>>, "
    "conversations array<struct<conv_id:{id},last_turn:int>>"
)


def chat_vocabulary(path: str) -> Vocabulary:
    """The tokens of a rank file, and one more for each mark of the template."""
    return Vocabulary.read(path, [mark.encode() for mark in (TURN, BODY, END)])


def escape(text: str) -> str:
    """Put one more backslash inside each control string, escaped or not."""
    return CONTROL.sub(lambda m: (m[1] or m[3]) + "\\" + (m[2] or m[4] or ""), text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: (m[1] or m[3]) + (m[2] or m[4] or ""), text)


def _structs(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays([f if isinstance(f, pa.Array) else pa.array(f, pa.int32()) for f in fields.values()], names=list(fields))


def _lists(counts: list[int], values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values)


def format_turns(turns: list[tuple[str, str]], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of turns (role, text) end to end, where each turn starts, plus the end, and where its text starts."""
    escaped = pa.array([escape(part) for turn in turns for part in turn], pa.large_string())
    found, counts = zip(*(vocabulary.encode(texts) for _, texts in chunks(escaped)), strict=True)
    parts, bounds = np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate([np.diff(ends) for ends in counts]))])
    place = 3 * np.arange(len(turns) + 1)  # three marks in each turn
    starts, bodies = bounds[::2] + place, bounds[1::2] + place[:-1] + 2
    ids = np.zeros(len(parts) + place[-1], np.int32)
    marks = len(vocabulary.bounds) - 4
    ids[starts[:-1]], ids[bodies - 1], ids[starts[1:] - 1] = marks, marks + 1, marks + 2
    ids[gather(np.column_stack([starts[:-1] + 1, bodies]).ravel(), np.diff(bounds))] = parts
    return ids, starts, bodies


def build_sequences(conversations: pa.Table, vocabulary: Vocabulary, max_tokens: int) -> pa.Table:
    """Sequences from conversations (``conv_id``, ``tree``, ``turns``: role and text in order); each holds such as begin alike, of one tree."""
    listed = conversations.column("turns").combine_chunks()
    spoken = zip(*(listed.flatten().field(part).fill_null("").to_pylist() for part in ("role", "text")), strict=True)
    known: dict[tuple, int] = {}
    turns, before, paths = [], [], []
    for n, tree in zip(listed.value_lengths().to_pylist(), conversations.column("tree").to_pylist(), strict=True):
        path, node = [], -1
        for _ in range(n):
            turn = next(spoken)
            parent, node = node, known.setdefault((node, turn) if path else (tree, turn, "first"), len(turns))
            if node == len(turns):
                turns.append(turn)
                before.append(parent)
            path.append(node)
        paths.append(path)
    ids, starts, bodies = format_turns(turns, vocabulary)
    lengths = np.diff(starts)
    position = [0] * len(turns)
    for node, parent in enumerate(before):
        position[node] = position[parent] + int(lengths[parent]) if parent >= 0 else 0

    # depth first: numbers grow along a path, so paths in order visit one branch after the other
    sequences, placed, size = [], {}, 0
    for c in sorted(range(len(paths)), key=paths.__getitem__):
        new = [node for node in paths[c] if node not in placed]
        more = int(lengths[new].sum())
        if paths[c][0] not in placed or size + more > max_tokens:
            new, placed, size = paths[c], {}, 0
            more = int(lengths[new].sum())
            sequences.append((placed, []))
        size += more
        placed.update(zip(new, range(len(placed), len(placed) + len(new)), strict=True))
        sequences[-1][1].append((c, placed[paths[c][-1]]))

    all_ids, all_positions, spans, parents, seen = [], [], [], [], []
    for placed, _ in sequences:
        nodes = np.fromiter(placed, np.int64)
        n = lengths[nodes]
        at = np.cumsum(n) - n
        all_ids.append(ids[gather(starts[nodes], n)])
        all_positions.append(np.arange(n.sum()) + np.repeat(np.array(position)[nodes] - at, n))
        text = bodies[nodes] - starts[nodes] + at
        learnt = np.array([turns[node][0] == "assistant" for node in placed])
        spans.append(np.column_stack([at, at + n, text, np.where(learnt, at + n - 1, text)]))
        own: list[list] = []
        for node in placed:
            parent = placed.get(before[node], -1)
            parents.append(parent)
            if parent < 0:
                own.append([])
                continue
            earlier, start, end = own[parent], int(at[parent]), int(at[parent] + n[parent])
            joins = earlier and earlier[-1][1] == start
            own.append([*earlier[:-1], (earlier[-1][0], end)] if joins else [*earlier, (start, end)])
        seen += own
    start, end, loss_start, loss_end = np.concatenate(spans).T
    flat = np.array([interval for own in seen for interval in own], np.int64).reshape(-1, 2)
    tokens = [len(part) for part in all_ids]
    leaves = [leaf for _, found in sequences for leaf in found]
    return pa.table({
        "ids": _lists(tokens, pa.array(np.concatenate(all_ids), pa.int32())),
        "positions": _lists(tokens, pa.array(np.concatenate(all_positions), pa.int32())),
        "turns": _lists([len(placed) for placed, _ in sequences], _structs(
            start=start, end=end, parent=parents, loss=_structs(start=loss_start, end=loss_end),
            ancestors=_lists([len(own) for own in seen], _structs(start=flat[:, 0], end=flat[:, 1])))),
        "conversations": _lists([len(found) for _, found in sequences], _structs(
            conv_id=conversations.column("conv_id").combine_chunks().take(pa.array([c for c, _ in leaves])), last_turn=[last for _, last in leaves])),
    })


def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``first`` and ``tree`` in tables of about a batch that never part rows with equal ones."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = list(zip(batch.column("first").to_pylist(), batch.column("tree").to_pylist(), strict=True))
        cut = next((i + 1 for i in range(len(keys) - 2, -1, -1) if keys[i] != keys[-1]), 0)
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def merge_conversations(turns: DataFrame, vocabulary: Vocabulary, tree_size: int = TREE_SIZE, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Sequences ``ids, positions, turns, conversations`` from rows ``conv_id, turn, role, text``.

    ``ids`` are tokens of a ``chat_vocabulary`` and ``positions`` their places
    along their own conversation. ``turns`` lists start, end, parent (the turn before, or -1),
    loss interval (the text of an assistant's turn, else empty) and ancestor intervals of each turn, in tokens;
    ``conversations`` names the last turn of each conversation. A sequence has at most
    ``max_tokens`` tokens, or one longer conversation; where a tree is
    cut, the next sequence repeats the turns that its conversations need. Turns are
    ordered by ``turn``, then role and text; nulls count as empty, repeated rows
    as further turns; without rows there are no sequences. Beginnings shared by more than ``tree_size`` conversations
    are spread over several trees, so no task gets them all: what follows
    decides the tree, and the id only where nothing follows.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    own = F.xxhash64("depth", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    # a beginning is known by the hashes of its turns and their places
    numbered = (
        turns.select("conv_id", "turn", "role", "text").withColumn("depth", F.row_number().over(order)).withColumn("own", own)
        .withColumn("beginning", F.bit_xor("own").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    entry = lambda beginning, n: F.struct(beginning.alias("beginning"), n.alias("n"))
    crowded = (
        numbered.groupBy("beginning").agg(F.first(F.col("beginning").bitwiseXOR(F.col("own"))).alias("before"), F.count("*").alias("n")).where(F.col("n") > tree_size)
        # conversations that go on to another crowded beginning are dealt out there
        .select(F.inline(F.array(entry(F.col("beginning"), F.col("n")), entry(F.col("before"), -F.col("n")))))
        .groupBy("beginning").agg(F.greatest(F.lit(1), F.ceil(F.sum("n") / tree_size)).alias("trees"))
    )
    marked = numbered.join(crowded, "beginning", "left")
    place = F.struct("depth", "beginning", "trees")
    whole = marked.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"),
        F.max(F.when(F.col("trees").isNotNull(), place)).alias("stem"), F.min(F.when(F.col("trees").isNull(), place)).alias("branch"))
    dealt = whole.select(
        "conv_id", "turns", F.coalesce("stem.beginning", "branch.beginning").alias("first"),
        F.pmod(F.coalesce("branch.beginning", F.xxhash64("conv_id")), F.coalesce("stem.trees", F.lit(1))).alias("tree"))
    schema = SEQUENCES.format(id=turns.schema["conv_id"].dataType.simpleString())
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_trees(batch for batch in batches if batch.num_rows):
            yield from build_sequences(table, shared.value, max_tokens).to_batches()

    return dealt.repartition("first", "tree").sortWithinPartitions("first", "tree").mapInArrow(build, schema)


def read_conversations(sequences: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``conv_id, turns, formatted_chars`` read back from the sequences' tokens.

    ``turns`` holds ``role, text, loss`` in order: the unescaped role and text,
    and the unescaped text of the tokens under the loss mask. ``formatted_chars`` counts
    the characters of the conversation with its marks.
    """
    kind = sequences.schema["conversations"].dataType.elementType["conv_id"].dataType.simpleString()
    shared = sequences.sparkSession.sparkContext.broadcast(vocabulary)

    def read_some(rows: pa.RecordBatch) -> pa.RecordBatch:
        ids = rows.column("ids").flatten().to_numpy().astype(np.int64)
        turns, conversations = rows.column("turns").flatten(), rows.column("conversations").flatten()
        # where each sequence starts among the tokens and turns of all
        tokens, n_turns, n_conversations = (rows.column(name).value_lengths().to_numpy().astype(np.int64) for name in ("ids", "turns", "conversations"))
        base, first = np.repeat(np.cumsum(tokens) - tokens, n_turns), np.cumsum(n_turns) - n_turns
        start, end = (turns.field(name).to_numpy() + base for name in ("start", "end"))
        loss = turns.field("loss")
        marks = np.flatnonzero(ids == len(shared.value.bounds) - 3)
        cuts = np.column_stack([start, start + 1, marks, marks + 1, end - 1, end, loss.field("start").to_numpy() + base, loss.field("end").to_numpy() + base])
        data, at = shared.value.decode(ids, cuts)
        data, texts = data.tobytes(), []
        for a, role, role_end, body, body_end, b, masked, masked_end in at.tolist():
            part = lambda i, j: unescape(data[i:j].decode())
            texts.append((part(role, role_end), part(body, body_end), part(masked, masked_end), len(data[a:b].decode())))
        parent = turns.field("parent").to_numpy()
        parents, paths = np.where(parent < 0, -1, parent + np.repeat(first, n_turns)).tolist(), []
        for node in (conversations.field("last_turn").to_numpy() + np.repeat(first, n_conversations)).tolist():
            path = []
            while node >= 0:
                path.append(node)
                node = parents[node]
            paths.append(path[::-1])
        role, text, learnt = (pa.array([texts[node][i] for path in paths for node in path], pa.string()) for i in range(3))
        chars = pa.array([sum(texts[node][3] for node in path) for path in paths], pa.int64())
        spoken = _lists([len(path) for path in paths], _structs(role=role, text=text, loss=learnt))
        return pa.RecordBatch.from_arrays([conversations.field("conv_id"), spoken, chars], names=["conv_id", "turns", "formatted_chars"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                yield read_some(batch.slice(i, 64))

    return sequences.mapInArrow(read, f"conv_id {kind}, turns array<struct<role:string,text:string,loss:string>>, formatted_chars bigint")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_conversations`` returns, to compare with the source."""
    joined = lambda part: F.array_join(F.transform("turns", part), "")
    loss: Column = joined(lambda t: t["loss"])
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(joined(lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
