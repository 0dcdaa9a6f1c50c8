"""Finding faults in conversations, and the cheapest edits that restore their turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn.  The cheapest edits are a shortest path (Viterbi) through the states of that
pattern.  Long conversations are cut into chunks that are solved at the same time: a chunk starts
from a guess of what the turns after it cost from each state, and runs again only if the true
costs differ from the guess by more than a constant, which seldom happens, because paths merge
within a few turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetwise.session import checkpoint_root

#: Turns in a chunk, at most; a power of two.
TURNS_IN_CHUNK = 4_096
BLANKS = " \t\n\x0b\f\r"

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that an added or renamed turn leads to, by the state before it.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, RENAME = "DIKR"
DELETE_COST, INSERT_COST, RENAME_COST, CUT_COST = 2, 5, 1, 5
#: What a conversation still costs when its turns are over, by state.
END = (0, 2 * INSERT_COST, INSERT_COST, 0)
GUESS = END

#: Faults of a turn.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
#: A turn is one letter for its role and fault: 4 roles (system, user, assistant, other) by 4 faults.
CODES = "ABCDEFGHIJKLMNOP"


def _kept_state(state: int, role: int) -> int | None:
    """Where a kept turn leads, if it may stand here."""
    if role == 0:
        return SYSTEM if state == START else None
    return role + 1 if role < 3 and NEXT[state] == role + 1 else None


def _choices(state: int, code: int, after: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cost to the end, edit and next state for a turn's deletion, keeping and renaming."""
    role, fault = divmod(code, 4)
    out = [(DELETE_COST + after[state], DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_COST * (fault == TRUNCATED)
        if (kept := _kept_state(state, role)) is not None:
            out.append((extra + after[kept], KEEP, kept))
        out.append((RENAME_COST + extra + after[NEXT[state]], RENAME, NEXT[state]))
    return out


#: For every turn code and state: (cost, edit, next state) of the edits that do not add a turn.
EDITS = [[_choices(state, code, (0, 0, 0, 0)) for state in range(4)] for code in range(16)]


def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before a turn, given those after it."""
    plain = [min(cost + after[to] for cost, _, to in edits) for edits in EDITS[code]]
    # Up to two turns may be added first; a third would repeat a state.
    once = [min(plain[s], INSERT_COST + plain[NEXT[s]]) for s in range(4)]
    return tuple(min(once[s], INSERT_COST + once[NEXT[s]]) for s in range(4))


def backward(codes: str, end: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs before the chunk's first turn, less their minimum, and that minimum."""
    base = 0
    for code in reversed(codes):
        end = costs_before(CODES.index(code), end)
        base += (least := min(end))
        end = tuple(c - least for c in end)
    return end, base


def trace(codes: str, end: tuple[int, ...], last: bool) -> list[tuple[int, str]]:
    """For every state before the chunk: the state after it and the cheapest edits, of equally
    cheap ones the least in ASCII order.  Turns missing at the very end are added."""
    costs = [end]
    for code in reversed(codes):
        costs.append(costs_before(CODES.index(code), costs[-1]))
    costs.reverse()
    out = []
    for state in range(4):
        edits = []
        for i, code in enumerate(codes):
            while True:
                left = costs[i][state]
                ways = [(edit, to) for cost, edit, to in EDITS[CODES.index(code)][state] if cost + costs[i + 1][to] == left]
                if INSERT_COST + costs[i][NEXT[state]] == left:
                    ways.append((INSERT, NEXT[state]))
                edit, state = min(ways)
                edits.append(edit)
                if edit != INSERT:
                    break
        while last and END[state]:
            edits.append(INSERT)
            state = NEXT[state]
        out.append((state, "".join(edits)))
    return out


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, their order over the whole table, and ``chunk``.  A conversation
    may span any number of sorted partitions."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, 64), F.xxhash64("text"), "came"]
    return rows.withColumn("came", F.monotonically_increasing_id()).orderBy(*order).drop("came").withColumn(
        "place", F.monotonically_increasing_id()).withColumn("chunk", F.shiftright("place", TURNS_IN_CHUNK.bit_length() - 1))


def _with_faults(placed: DataFrame) -> DataFrame:
    """``placed`` with the first fault of each row."""
    digest = F.md5(F.concat_ws("\n", F.md5("role"), "text"))
    rows = placed.withColumn("same", digest)
    again = rows.groupBy(F.col("conv_id").alias("c"), F.col("same").alias("s")).agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1")
    last = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    fault = F.when(last == "", BLANK).when(F.col("place") > F.col("first"), DUPLICATE).when(~last.isin(*".!?"), TRUNCATED).otherwise(SOUND)
    return rows.join(again, (F.col("conv_id") == F.col("c")) & (F.col("same") == F.col("s")), "left").select(
        "conv_id", "turn", "role", "place", "chunk", fault.alias("fault"))


def _chunks(faulty: DataFrame) -> DataFrame:
    """One row for each chunk of a conversation: its turns as codes, and counts of faults."""
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    code = F.substring(F.lit(CODES), F.when(role == 0, 3).otherwise(role - 1).cast("int") * 4 + F.col("fault") + 1, F.lit(1))
    turns = F.sort_array(F.collect_list(F.struct("place", code.alias("code"), F.substring("role", 1, 1).alias("initial"))))
    return faulty.groupBy("conv_id", "chunk").agg(
        turns.alias("turns"), *(F.count_if(F.col("fault") == f).alias(name) for f, name in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))),
    ).select("conv_id", "chunk", "blank", "duplicate", "truncated", F.array_join("turns.code", "").alias("codes"))


def _solve(chunks: DataFrame) -> DataFrame:
    """``chunks`` (with ``end``, the costs after them) with ``start`` and ``base``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = [backward(codes, tuple(end)) for codes, end in zip(batch.column("codes").to_pylist(), batch.column("end").to_pylist())]
            yield batch.append_column("start", pa.array([list(s) for s, _ in solved], pa.list_(pa.int64()))).append_column(
                "base", pa.array([b for _, b in solved], pa.int64()))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema)
    return chunks.mapInArrow(run, f"{schema}, start array<long>, base long")


def _numbers(values: tuple[int, ...]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _settled_costs(chunks: DataFrame) -> DataFrame:
    """``chunks(conv_id, n, last, codes)`` with ``end``, the true costs after them less their
    minimum, and ``base``, what they add to the cost of their conversation."""
    solved = _solve(chunks.withColumn("end", F.when(F.col("last"), _numbers(END)).otherwise(_numbers(GUESS)))).checkpoint()
    while True:
        following = solved.select(F.col("conv_id").alias("c"), (F.col("n") - 1).alias("m"), F.col("start").alias("true_end"))
        joined = solved.join(following, (F.col("conv_id") == F.col("c")) & (F.col("n") == F.col("m")), "left").drop("c", "m")
        wrong = ~F.col("last") & (F.col("end") != F.col("true_end"))
        again = joined.filter(wrong)
        if again.isEmpty():
            return solved
        repeated = _solve(again.drop("end", "start", "base").withColumnRenamed("true_end", "end"))
        solved = joined.filter(~wrong).drop("true_end").unionByName(repeated).checkpoint()


def _settled_states(traced: DataFrame) -> DataFrame:
    """``traced(conv_id, n, exits)`` with ``state``, the state before each chunk."""
    known = traced.withColumn("state", F.when(F.col("n") == 0, START).otherwise(ASSISTANT)).checkpoint()
    while True:
        before = known.select(F.col("conv_id").alias("c"), (F.col("n") + 1).alias("m"), F.get("exits", F.col("state")).alias("true_state"))
        joined = known.join(before, (F.col("conv_id") == F.col("c")) & (F.col("n") == F.col("m")), "left").drop("c", "m")
        if joined.filter(F.col("state") != F.col("true_state")).isEmpty():
            return known
        known = joined.withColumn("state", F.coalesce("true_state", "state")).drop("true_state").checkpoint()


def _traced(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, n, exits, edits)``: state after the chunk and edits, by the state before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trace(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("codes", "end", "last")))]
            yield batch.select(["conv_id", "chunk", "n"]).append_column("exits", pa.array([[s for s, _ in f] for f in found], pa.list_(pa.int32()))).append_column(
                "edits", pa.array([[e for _, e in f] for f in found], pa.list_(pa.string())))

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.select("conv_id", "chunk", "n", "codes", "end", "last").mapInArrow(
        run, f"conv_id {kind}, chunk long, n int, exits array<int>, edits array<string>")


def _repaired(placed: DataFrame, chosen: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)``: rows meet their chunk's edits in sorted partitions, so a
    task holds one row and one chunk's edits at a time, however long the conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, written, edits, state = None, None, False, iter(""), START

        def write(role: str, text: str) -> None:
            nonlocal written
            digest.update(("\n" * written + f"{role}:{text}").encode())
            written = True

        for batch in batches:
            done = []
            for conv, role, text, new_edits in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "edits"))):
                if conv != now:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest, written, state = conv, hashlib.sha256(), False, START
                if new_edits is not None:  # a chunk begins, or the turns added at the very end
                    edits = iter(new_edits)
                    if role is not None:
                        continue
                for edit in edits:
                    if edit == INSERT:
                        state = NEXT[state]
                        write(ROLE[state], "")
                        continue
                    if edit == KEEP:
                        state = _kept_state(state, "sua".index(role[0]))
                        write(role, text)
                    elif edit == RENAME:
                        state = NEXT[state]
                        write(ROLE[state], text)
                    break
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch.schema.field("conv_id").type), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field("conv_id").type), pa.array([digest.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    tail = F.regexp_extract("audit", "I*$", 0)
    heads = chosen.select("conv_id", "chunk", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"), F.col("audit").alias("edits"))
    tails = chosen.filter(tail != "").select(
        "conv_id", "chunk", F.lit(2**62).alias("place"), F.lit(None).cast("string").alias("role"), F.lit("").alias("text"), tail.alias("edits"))
    kind = placed.schema["conv_id"].dataType.simpleString()
    return placed.select("conv_id", "chunk", "place", "role", "text", F.lit(None).cast("string").alias("edits")).unionByName(heads).unionByName(tails).repartition(
        "conv_id").sortWithinPartitions("conv_id", "chunk", "place").select("conv_id", "role", "text", "edits").mapInArrow(
        run, f"conv_id {kind}, repaired_sha256 string")


def repair(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``conversations(conv_id, turn, role,
    text)``, whose rows are ordered by turn (nulls first).

    ``gaps``: turn numbers missing between the first and the last.  Each row counts for its first
    fault: ``blank`` text, ``duplicate`` of an earlier row's role and text, or ``truncated``, not
    ending in ``.``, ``!`` or ``?``.  ``illegal``: neighbours other than system-user,
    user-assistant and assistant-user, told by the first letter.  ``audit`` holds an initial for
    each edit: keep (free), rename the role (1), delete (2; a must for blank and duplicate rows),
    insert an empty turn (5); a truncated row that stays adds 5.  ``cost`` is their sum, and
    ``repaired_sha256`` the digest of the repaired ``role:text`` lines.

    A null role or text is one space.  Rows with a null id take no part.  Other columns are not
    read."""
    checkpoint_root(spark)
    filled = conversations.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = _placed(filled).checkpoint()
    cut = _chunks(_with_faults(placed)).checkpoint()
    ahead = Window.partitionBy("conv_id").orderBy("chunk")
    chunks = cut.withColumns({
        "n": F.row_number().over(ahead) - 1, "next_code": F.lead(F.substring("codes", 1, 1)).over(ahead)}).withColumn("last", F.col("next_code").isNull())
    solved = _settled_costs(chunks)
    exits = _settled_states(_traced(solved))
    chosen = exits.select("conv_id", "chunk", "n", F.get("edits", F.col("state")).alias("audit")).checkpoint()

    # Neighbours as role numbers, a chunk's last turn with the next chunk's first.
    roles = F.translate(F.concat("codes", F.coalesce("next_code", F.lit(""))), CODES, "ssssuuuuaaaaoooo")
    following = F.regexp_count(roles, F.lit("s(?=u)")) + F.regexp_count(roles, F.lit("u(?=a)")) + F.regexp_count(roles, F.lit("a(?=u)"))
    first_cost = F.when(F.col("n") == 0, F.col("start")[START]).otherwise(0)
    totals = solved.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")), F.sum(F.length(roles) - 1 - following).alias("illegal"),
        F.sum(F.col("base") + first_cost).alias("cost"))
    turns = placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    audits = chosen.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("n", "audit")))["audit"], "").alias("audit"))
    return turns.join(totals, "conv_id").join(audits, "conv_id").join(_repaired(placed, chosen), "conv_id").select(
        "conv_id", *(F.col(c).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), "audit", "repaired_sha256")
