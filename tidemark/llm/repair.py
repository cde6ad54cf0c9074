"""Cheapest repair of the turn structure of conversations.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Per turn an edit keeps it, gives
it another role or deletes it; missing turns are inserted. The cheapest series of
edits comes from a dynamic program over the turns and the four states a
conversation can be in. Every series is a node that links to the one it extends,
so all of them share their beginnings. Of equally cheap series the one that sorts
first wins: links over powers of two and rolling hashes find the first edit in
which two series differ, without spelling them out.

Texts never gather. Conversations are cut into pages of turns, and the program
reads only a few bytes per turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from itertools import pairwise

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.storage import store

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
PAGE_TURNS, PAGE_CHARACTERS = 1024, 4_000_000
DIGEST_BYTES = 16
PAGE = ("conv_id long, page long, turns array<long>, roles array<string>, texts array<string>, initials string, "
        "faults string, digests binary, lowest long, highest long, numbers long")
#: What the program needs to know of a page.
OUTLINE = ["page", "initials", "faults", "digests", "lowest", "highest", "numbers"]
AUDIT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "pages array<struct<page: long, state: int, edits: string>>")
REPAIRED = "conv_id long, page long, place int, turn long, edit string, role string, text string"

#: States: nothing yet, after the system turn, after a user turn, after an
#: assistant turn. Each maps the role initials that may follow to the next state.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role of a turn that is inserted or given another role in each state.
EXPECTED = ("user", "user", "assistant", "user")
COMPLETE = (0, 3)
LEGAL_PAIRS = {"su", "ua", "au"}


class EditTree:
    """Series of edits that share their beginnings; node 0 is the empty one."""

    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.letters, self.depths, self.hashes = [""], [0], [0]
        #: Per node its ancestors at distances 1, 2, 4, ...
        self.above: list[list[int]] = [[]]

    def extended(self, node: int, letter: str) -> int:
        above = [node]
        while len(self.above[above[-1]]) >= len(above):
            above.append(self.above[above[-1]][len(above) - 1])
        self.above.append(above)
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * self.BASE + ord(letter)) % self.MODULUS)
        return len(self.letters) - 1

    def cut(self, node: int, depth: int) -> int:
        """The beginning of a series that has ``depth`` edits."""
        while self.depths[node] > depth:
            node = self.above[node][(self.depths[node] - depth).bit_length() - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether series ``a`` sorts before series ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.cut(a, depth), self.cut(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for i in reversed(range(len(self.above[x]))):
                if i < len(self.above[x]) and self.hashes[self.above[x][i]] != self.hashes[self.above[y][i]]:
                    x, y = self.above[x][i], self.above[y][i]
        # Equal hashes can belong to different series: look for an earlier difference.
        smaller = self.depths[a] < self.depths[b]
        while x != y:
            if self.letters[x] != self.letters[y]:
                smaller = self.letters[x] < self.letters[y]
            x, y = self.above[x][0], self.above[y][0]
        return smaller

    def spelt(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letters[node])
            node = self.above[node][0]
        return "".join(reversed(letters))


def cheapest_edits(initials: str, faults: Sequence[str]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equal ones the first in order.

    ``initials`` has the first letter of each turn's role, ``faults`` its fault:
    ``b`` blank and ``d`` duplicate must go, ``t`` truncated costs more to keep.
    """
    tree = EditTree()
    best: dict[int, tuple[int, int]] = {0: (0, 0)}

    def offer(table: dict[int, tuple[int, int]], state: int, cost: int, node: int, letter: str) -> bool:
        known = table.get(state)
        if known and known[0] < cost:
            return False
        extended = tree.extended(node, letter)
        if known and known[0] == cost and not tree.before(extended, known[1]):
            return False
        table[state] = cost, extended
        return True

    def insert() -> None:
        waiting = list(best)
        while waiting:
            state = waiting.pop()
            after = NEXT[state][EXPECTED[state][0]]
            if offer(best, after, best[state][0] + INSERT_COST, best[state][1], INSERT):
                waiting.append(after)

    for initial, fault in zip(initials, faults):
        insert()
        following: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(following, state, cost + DELETE_COST, node, DELETE)
            if fault not in "bd":
                cost += TRUNCATED_COST if fault == "t" else 0
                if initial in NEXT[state]:
                    offer(following, NEXT[state][initial], cost, node, KEEP)
                offer(following, NEXT[state][EXPECTED[state][0]], cost + REROLE_COST, node, REROLE)
        best = following
    insert()
    first, *others = (best[state] for state in COMPLETE if state in best)
    for other in others:
        if other[0] < first[0] or other[0] == first[0] and tree.before(other[1], first[1]):
            first = other
    return first[0], tree.spelt(first[1])


def pages(turns: DataFrame) -> DataFrame:
    """Conversations as pages of up to ``PAGE_TURNS`` turns in order, with each
    turn's role initial, its own fault and a digest of role and text."""
    schema = to_arrow_schema(StructType.fromDDL(PAGE))

    def page(owner: int, number: int, rows: list[tuple]) -> pa.RecordBatch:
        turns, roles, texts = zip(*rows)
        bare, numbers = [text.strip(WHITE_SPACE) for text in texts], {turn for turn in turns if turn is not None}
        return pa.RecordBatch.from_pylist([{
            "conv_id": owner, "page": number, "turns": turns, "roles": roles, "texts": texts,
            "initials": "".join(role[:1] if role[:1] in ("s", "u", "a") else "-" for role in roles),
            "faults": "".join("b" if not text else "-" if text.endswith(SENTENCE_ENDS) else "t" for text in bare),
            "digests": b"".join(blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=DIGEST_BYTES).digest()
                                for role, text in zip(roles, texts)),
            "lowest": min(numbers, default=None), "highest": max(numbers, default=None), "numbers": len(numbers)}], schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks hold ascending ranges, so page numbers ascend through a conversation.
        number, owner, rows, size = TaskContext.get().partitionId() << 32, None, [], 0
        for batch in batches:
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and (conv_id != owner or len(rows) == PAGE_TURNS or size >= PAGE_CHARACTERS):
                    yield page(owner, number, rows)
                    number, rows, size = number + 1, [], 0
                owner, size = conv_id, size + len(row[2])
                rows.append(tuple(row))
        if rows:
            yield page(owner, number, rows)

    order = ["conv_id", "turn", "role", "text"]
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(x, F.lit("")).alias(x) for x in order[2:])) \
        .repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(cut, PAGE)


def audited(parts: list[dict]) -> dict:
    """Faults and cheapest edits of a conversation, from its pages' outlines;
    each page gets its edits and the state in which they begin."""
    initials, own = ("".join(part[name] for part in parts) for name in ("initials", "faults"))
    digests, seen, faults = b"".join(part["digests"] for part in parts), set(), []
    for i, fault in enumerate(own):
        digest = digests[i * DIGEST_BYTES:(i + 1) * DIGEST_BYTES]
        faults.append("d" if fault != "b" and digest in seen else fault)
        seen.add(digest)
    cost, audit = cheapest_edits(initials, faults)
    shares, at, row, state, end = [], 0, 0, 0, 0
    for part in parts:
        start, begin, end = at, state, end + len(part["initials"])
        while at < len(audit) and (row < end or part is parts[-1]):
            if audit[at] != DELETE:
                state = NEXT[state][initials[row] if audit[at] == KEEP else EXPECTED[state][0]]
            row += audit[at] != INSERT
            at += 1
        shares.append({"page": part["page"], "state": begin, "edits": audit[start:at]})
    numbered = [part for part in parts if part["numbers"]]
    shared = sum(a["highest"] == b["lowest"] for a, b in pairwise(numbered))
    span = numbered[-1]["highest"] - numbered[0]["lowest"] + 1 if numbered else 0
    return {"gaps": span - sum(part["numbers"] for part in numbered) + shared, "blank": faults.count("b"),
            "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in LEGAL_PAIRS for a, b in pairwise(initials)), "cost": cost, "audit": audit, "pages": shares}


def repair(spark: SparkSession, turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits of all conversations, and their repaired turns.

    An audit counts missing turn numbers, faults (a blank turn; one whose role
    and text came before; one that doesn't end like a sentence) and illegal
    neighbours, and has the cost and letters of the cheapest edits. Repaired
    turns are in order of (page, place); inserted ones have no turn number and
    no text.

    Turns follow their number, nulls first, then role and text. A null role or
    text is empty, repeated rows are duplicate turns, and turns without a
    conversation id are left out.
    """
    audit_schema, turn_schema = (to_arrow_schema(StructType.fromDDL(x)) for x in (AUDIT, REPAIRED))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"conv_id": row["conv_id"], **audited(row["parts"])} for row in batch.to_pylist()],
                                             audit_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                state, given, rows = row["state"], zip(row["turns"], row["roles"], row["texts"]), []
                for edit in row["edits"]:
                    turn, role, text = (None, "", "") if edit == INSERT else next(given)
                    if edit != DELETE:
                        role = role if edit == KEEP else EXPECTED[state]
                        state = NEXT[state][role[0]]
                        rows.append({"conv_id": row["conv_id"], "page": row["page"], "place": len(rows), "turn": turn,
                                     "edit": edit, "role": role, "text": text})
                yield pa.RecordBatch.from_pylist(rows, turn_schema)

    stored = store(spark, pages(turns), "conversation-pages")
    outlines = stored.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*OUTLINE))).alias("parts"))
    audits = store(spark, outlines.mapInArrow(audit, AUDIT), "audits")
    edits = audits.select("conv_id", F.inline("pages"))
    repaired = stored.select("conv_id", "page", "turns", "roles", "texts").join(edits, ["conv_id", "page"]).mapInArrow(apply, REPAIRED)
    return audits.drop("pages"), repaired
