"""Repairing the role order of conversations by rank-convergence parallel Viterbi (Maleki et al., PPoPP 2014).

1. Messages are put in order, their faults are marked, and each conversation is cut into chunks.
2. All chunks run the backward recursion at once, each but the last from a guessed cost vector.
3. Fix-up passes rerun a chunk from its successor's result until it differs from the earlier run only by a
   constant, which usually takes a few messages. They end when every chunk agrees with its successor.
4. The stitched vectors drive the tracing of the cheapest edits. The state in which a chunk is entered
   is guessed and fixed up in the same way, from the other side.

So a conversation of any length is spread over all tasks, and the passes move one letter per message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, count, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    get,
    lag,
    least,
    left,
    lit,
    octet_length,
    posexplode,
    repeat,
    right,
    sha2,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from lendspark.functions.running import running_sum, sum_before
from lendspark.llm.batches import bounded_slices
from lendspark.llm.text import SPACE_CHARACTERS, whole_text
from lendspark.llm.viterbi import (
    DELETE,
    START,
    STATES,
    UNUSABLE,
    Costs,
    fix_up,
    head_vector,
    trace,
)
from lendspark.operators.series import Series, number_rows
from lendspark.operators.skew import Groups
from lendspark.workspace import as_table, ship_library, spread

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL_NEIGHBOURS = "su", "ua", "au"
# In the first fix-up pass a task sweeps this many neighbouring chunks, and in each further pass so many times more.
SWEEP = 16
STEP = pa.struct({"edit": pa.string(), "message": pa.int32(), "role": pa.string()})
TRACE = pa.struct({"steps": pa.list_(STEP), "state": pa.int32(), "cost": pa.int64()})
TRACE_TYPE = "struct<steps array<struct<edit string, message int, role string>>, state int, cost long>"
Chunk = dict[str, Any]


@dataclass(frozen=True)
class RepairSettings:
    """A chunk has at most ``chunk_messages`` messages, and ``chunk_bytes`` of text plus one. That changes no result."""

    costs: Costs = Costs()
    chunk_messages: int = 256
    chunk_bytes: int = 2**20

    def __post_init__(self) -> None:
        if (
            min(self.chunk_messages, self.chunk_bytes, self.costs.insert) < 1
            or min(self.costs) < 0
        ):
            raise ValueError(
                "chunk sizes and the cost of inserting must be positive, and no cost negative"
            )


@dataclass(frozen=True)
class Repair:
    """The cheapest edits after which each conversation reads ``(system? (user assistant)+)?``, by its roles' initials.

    A message has the first of these faults that applies: it is *blank*, a *duplicate* of an earlier role and
    text, or *truncated*, that is, it does not end in a full stop, exclamation or question mark. The first two
    must be deleted. Of equally cheap edits, those win whose initials (Delete, Insert, Keep, Rerole) sort first.

    Messages are in the order of their turns, null first, then of role and text. A null text is blank, a null
    role is the empty one, and rows without a conv_id form one conversation. Repeats of a row are deleted like
    any duplicate. Texts of any length stay whole, further columns are ignored, and an empty table gives no rows.
    """

    chunks: DataFrame

    @classmethod
    def of(
        cls, messages: DataFrame, settings: RepairSettings = RepairSettings()
    ) -> Repair:
        """Plan the repair of ``messages`` (conv_id, turn, role, text)."""
        ship_library(messages.sparkSession)
        costs = settings.costs
        chunks = as_table(_chunks(messages, settings))
        whole = {
            "tail": lit(list(costs.at_end())),
            "entry": lit(START),
            "is_last": lit(True),
        }
        ready = chunks.filter(col("is_whole")).withColumns(
            {**whole, "first_turn": lit(0).cast("long")}
        )
        cut = chunks.filter(~col("is_whole"))
        if cut.count():
            ready = ready.unionByName(
                cut.join(_borders(cut.select("place", "symbols"), costs), "place")
            )
        traced = ready.select("*", "place.*", _traced(costs).alias("trace"))
        cost = col("cost") + col("trace.cost")
        steps = transform("trace.steps", _applied)
        return cls(traced.withColumns({"cost": cost, "steps": steps}))

    def edits(self) -> DataFrame:
        """The log: conv_id, order, edit, and the message's turn, fault, old_role, role and text.

        A row that came in ``copies`` times is logged once; all copies but the first are deleted.
        """
        steps = self.chunks.select(
            "conv_id", "chunk", posexplode("steps").alias("number", "step")
        )
        return steps.select(
            "conv_id", struct("chunk", "number").alias("order"), "step.*"
        )

    def repaired(self) -> DataFrame:
        """The repaired conversations: conv_id, turn from 0, role and text. Inserted messages have an empty text."""
        kept = self.chunks.select(
            "conv_id",
            "first_turn",
            posexplode(_surviving("steps")).alias("number", "step"),
        )
        return kept.select(
            "conv_id",
            (col("first_turn") + col("number")).alias("turn"),
            "step.role",
            "step.text",
        )

    def report(self) -> DataFrame:
        """Per conv_id: gaps (missing turn numbers), the count of each fault, illegal neighbours, and the cost."""
        span = (
            F.max("last_known_turn").cast("decimal(20, 0)")
            - F.min("first_known_turn")
            + 1
        )
        gaps = when(F.sum("turns") == 0, 0).otherwise(
            (span - F.sum("turns")).try_cast("long")
        )
        totals = (F.sum(name).alias(name) for name in (*FAULTS, "illegal", "cost"))
        return self.chunks.groupBy("conv_id").agg(gaps.alias("gaps"), *totals)

    def digests(self) -> DataFrame:
        """Per conv_id: the edits' initials as audit, and repaired_sha256 of its ``role:text`` lines.

        SHA-256 cannot be taken in parts, so for this alone the chunks of a conversation stream through one task.
        """
        letters = transform(
            "steps",
            lambda step: concat(step["edit"], repeat(lit(DELETE), step["copies"] - 1)),
        )
        lines = transform(
            _surviving("steps"), lambda step: concat_ws(":", step["role"], step["text"])
        )
        spelled = self.chunks.withColumns(
            {"audit": concat_ws("", letters), "text": concat_ws("\n", lines)}
        )
        digest = sha2("text", 256).alias("repaired_sha256")
        whole = spelled.filter(col("is_whole")).select("conv_id", "audit", digest)
        cut = spread(
            spelled.filter(~col("is_whole")).select(
                "conv_id", "chunk", "audit", "text"
            ),
            "conv_id",
        )
        return whole.union(
            cut.sortWithinPartitions("conv_id", "chunk").mapInArrow(
                _digest, whole.schema.toNullable()
            )
        )


def _chunks(messages: DataFrame, settings: RepairSettings) -> DataFrame:
    """One row per chunk: its place, messages, their symbols and counts, and whether it is a whole conversation.

    Equal rows collapse before the shuffle, and ``cost`` is that of deleting all but one of them.
    """
    turn, role, text, fault, copies = map(
        col, ("turn", "role", "text", "fault", "copies")
    )
    rows = messages.select(
        "conv_id",
        turn.cast("long"),
        whole_text("role").alias("role"),
        whole_text().alias("text"),
    )
    groups = Groups.measure(rows, ["conv_id"])
    # Unless some conversation is too long for a task, one shuffle serves every step below.
    distinct = (rows if groups.pieces else spread(rows, "conv_id")).groupBy(
        *rows.columns
    )
    distinct = distinct.agg(F.count("*").alias("copies"))
    order = [turn.isNotNull(), coalesce(turn, lit(0)), role, text]
    numbered = number_rows(
        distinct, groups.subdivide(rows, "role", "text"), order, "occurrence"
    )
    ending = right(btrim(text, lit(SPACE_CHARACTERS)), lit(1))
    faults = (
        when(ending == "", BLANK)
        .when(col("occurrence") > 1, DUPLICATE)
        .when(~ending.isin(*".!?"), TRUNCATED)
    )
    size = settings.chunk_messages
    weight = least(
        floor(octet_length(text) / settings.chunk_bytes * size) + 1, lit(size)
    )
    marked = numbered.withColumns(
        {"fault": faults, "weight": weight, "initial": left(role, lit(1))}
    )

    def look_back(some: DataFrame, window: WindowSpec) -> DataFrame:
        neighbours = concat(lag("initial").over(window), "initial")
        is_new_turn = turn.isNotNull() & ~turn.eqNullSafe(lag(turn).over(window))
        return some.withColumns(
            {
                "is_illegal": ~neighbours.isin(*LEGAL_NEIGHBOURS),
                "is_new_turn": is_new_turn,
            }
        )

    series = Series.of(as_table(marked) if groups.pieces else marked, groups, order)
    placed = series.trailing(1, look_back).running(filled=running_sum("weight")).rows
    letter = when(col("initial").isin(*"sua"), col("initial")).otherwise("o")
    symbol = (
        when(fault.isNull(), letter)
        .when(fault == TRUNCATED, upper(letter))
        .otherwise(UNUSABLE)
    )
    chunk = call_function("div", col("filled") - col("weight"), lit(size))
    message = struct(turn, role, text, fault, copies, symbol.alias("symbol"))
    chunks = placed.groupBy("conv_id", chunk.alias("chunk")).agg(
        sort_array(collect_list(message)).alias("messages"),
        F.sum(when(fault == BLANK, copies).otherwise(0)).alias(BLANK),
        F.sum(
            when(fault == BLANK, 0)
            .when(fault == DUPLICATE, copies)
            .otherwise(copies - 1)
        ).alias(DUPLICATE),
        count_if(fault == TRUNCATED).alias(TRUNCATED),
        (count_if("is_illegal") + F.sum(copies - 1)).alias("illegal"),
        F.sum((copies - 1) * settings.costs.delete).alias("cost"),
        count_if("is_new_turn").alias("turns"),
        F.min(turn).alias("first_known_turn"),
        F.max(turn).alias("last_known_turn"),
    )
    siblings = Window.partitionBy("conv_id", when(groups.is_oversized(), col("chunk")))
    derived = {
        "is_whole": ~groups.is_oversized() & (F.max("chunk").over(siblings) == 0),
        "symbols": concat_ws("", "messages.symbol"),
        "place": struct("conv_id", "chunk"),
    }
    return chunks.withColumns(derived).drop("conv_id", "chunk")


def _borders(chunks: DataFrame, costs: Costs) -> DataFrame:
    """For each chunk (place, symbols): the vector after it, the state before it, is_last, and its first new turn."""

    def run_backwards(chunk: Chunk, tail: list[int]) -> list[int]:
        if chunk["result"] is None:
            return list(head_vector(chunk["symbols"], tuple(tail), costs))
        return list(
            fix_up(
                chunk["symbols"],
                tuple(tail),
                tuple(chunk["start"]),
                tuple(chunk["result"]),
                costs,
            )
        )

    def run_forwards(chunk: Chunk, state: int) -> int:
        return trace(chunk["symbols"], tuple(chunk["tail"]), state, False, costs).state

    stitched = _converge(
        chunks, run_backwards, -1, lit(list(costs.at_end())), lit([0] * len(STATES))
    )
    stitched = stitched.select(
        "place",
        "symbols",
        col("start").alias("tail"),
        col("is_outermost").alias("is_last"),
    )
    entered = _converge(
        stitched, run_forwards, 1, lit(START), lit(START)
    ).withColumnRenamed("start", "entry")
    borders = entered.withColumn("turns", F.size(_surviving(_traced(costs)["steps"])))
    borders = borders.select("place", "place.*", "tail", "entry", "is_last", "turns")
    numbered = (
        Series.of(borders, ["conv_id"], ["chunk"])
        .running(first_turn=sum_before("turns"))
        .rows
    )
    return numbered.drop("conv_id", "chunk", "turns")


def _converge(
    chunks: DataFrame,
    run: Callable[[Chunk, Any], Any],
    way: int,
    known: Column,
    guess: Column,
) -> DataFrame:
    """Give each chunk the ``start`` that equals the ``result`` of running its neighbour, going ``way`` (1 or -1).

    The outermost chunk starts from ``known`` and the others at first from ``guess``. Where a correction never
    dies out, as in a monologue, the widening sweeps keep the number of passes logarithmic.
    """
    conv_id = col("place.conv_id")
    number = col("place.chunk")
    next_place = struct(conv_id, (number + way).alias("chunk")).alias("place")

    def sweep(
        batches: Iterable[pa.RecordBatch], chained: bool
    ) -> Iterator[pa.RecordBatch]:
        follower, result = None, None
        for batch in batches:
            some = batch.to_pylist()
            for chunk in some:
                start = (
                    result
                    if chained and chunk["place"] == follower
                    else chunk["offered"]
                )
                if start != chunk["start"]:
                    chunk.update(result=run(chunk, start), start=start)
                follower = {**chunk["place"], "chunk": chunk["place"]["chunk"] + way}
                result = chunk["result"]
            yield pa.RecordBatch.from_pylist(some, batch.schema)

    def swept(offers: DataFrame, chained: bool) -> DataFrame:
        return as_table(
            offers.mapInArrow(
                lambda batches: sweep(batches, chained), offers.schema
            ).drop("offered")
        )

    inner = chunks.select(next_place, lit(False).alias("is_outermost"))
    unknown = when(lit(False), known)
    offered = when(col("is_outermost"), known)
    first = chunks.join(inner, "place", "left").fillna({"is_outermost": True})
    state = swept(
        first.withColumns(
            {"start": unknown, "result": unknown, "offered": offered.otherwise(guess)}
        ),
        False,
    )
    for passes in count(1):
        results = state.select(next_place, col("result").alias("offered"))
        offers = state.join(results, "place", "left").withColumn(
            "offered", offered.otherwise(col("offered"))
        )
        if not offers.filter(col("offered") != col("start")).count():
            return state
        stretches = spread(
            offers, conv_id, call_function("div", number, lit(SWEEP**passes))
        )
        state = swept(stretches.sortWithinPartitions(conv_id, number * way), True)


def _traced(costs: Costs) -> Column:
    def trace_chunks(
        symbols: pa.Array, tails: pa.Array, states: pa.Array, are_last: pa.Array
    ) -> pa.Array:
        chunks = zip(
            symbols.to_pylist(),
            map(tuple, tails.to_pylist()),
            states.to_pylist(),
            are_last.to_pylist(),
        )
        return pa.array([trace(*chunk, costs) for chunk in chunks], TRACE)

    return arrow_udf(trace_chunks, TRACE_TYPE)("symbols", "tail", "entry", "is_last")


def _applied(step: Column) -> Column:
    """A traced step with its message as it is afterwards."""
    message = get("messages", step["message"])
    fields = {
        "edit": step["edit"],
        "turn": message["turn"],
        "fault": message["fault"],
        "old_role": message["role"],
        "role": coalesce(step["role"], message["role"]),
        "text": coalesce(message["text"], lit("")),
        "copies": coalesce(message["copies"], lit(1)),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _surviving(steps: Column | str) -> Column:
    return F.filter(steps, lambda step: step["edit"] != DELETE)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the sorted chunks of each conversation into its audit and hash."""

    def folded(conv_id: Any, chunks: Iterable[Chunk]) -> tuple[Any, str, str]:
        audit = []
        digest = hashlib.sha256()
        separator = ""
        for chunk in chunks:
            audit.append(chunk["audit"])
            if chunk["text"]:
                digest.update(f"{separator}{chunk['text']}".encode())
                separator = "\n"
        return conv_id, "".join(audit), digest.hexdigest()

    slices = bounded_slices(batches)
    for first in slices:
        rows = (row for batch in chain([first], slices) for row in batch.to_pylist())
        for some in batched(
            (folded(*group) for group in groupby(rows, itemgetter("conv_id"))), 256
        ):
            ids, audits, digests = zip(*some)
            conv_ids = pa.array(ids, first["conv_id"].type)
            yield pa.record_batch(
                {"conv_id": conv_ids, "audit": audits, "repaired_sha256": digests}
            )
