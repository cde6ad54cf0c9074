"""Document fingerprints that tell how much two versions share.

A fingerprint is an invertible Bloom lookup table over the digests of a text's
pieces, which are lines or, where those are long, parts of them: every digest is mixed into three cells, each with a count, the
exclusive or of its digests and of their check hashes. Subtracting the tables of
two versions leaves only what differs, and peeling cells that hold a single
digest recovers the differing digests one by one. If a table is too small for
the difference, the digests are compared again with larger ones. Everything is a
SQL expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cells of the fingerprint; a third of them for each of a digest's places.
CELLS = 24
#: Texts with more digests are compared in groups of about so many a text; cells
#: per group of each attempt.
GROUP_DIGESTS = 4
GROUP_CELLS = (18, 36, 72)
ROUNDS = 4
#: Bits of a digest that choose its cell in each third of a table, and those
#: above that choose its group.
PLACE_BITS = 15
#: Lines and sentences of more characters are split further.
LONG = 80
SENTENCE_END = r"(?<=[.!?])\s+|(?<=[。！？])"
#: One in so many words, or characters of a long word, ends a piece.
PIECE_WORDS = 8
PIECE_CHARS = 24


def split_long(pieces: Column, parts: Callable[[Column], Column]) -> Column:
    """The pieces, long ones replaced by their parts."""
    return F.flatten(F.transform(pieces, lambda piece: F.when(F.length(piece) > LONG, parts(piece))
                                 .otherwise(F.array(piece))))


def content_parts(text: Column, between: str, one_in: int) -> Column:
    """The text cut after some of its units, chosen by their hash alone, so an
    edit moves no cut but those beside it. A long unit stands alone."""
    units = F.transform(F.split(text, between), lambda unit: F.when(
        F.length(unit) > LONG, F.concat(F.lit("\n"), unit, F.lit("\n"))).when(
        F.pmod(F.xxhash64(unit), F.lit(one_in)) == 0, F.concat(unit, F.lit("\n"))).otherwise(unit))
    return F.split(F.array_join(units, between), "\n")


def paragraph_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's lines that aren't blank. Long lines
    count by sentence, long sentences by groups of words, and long words, as in
    scripts without spaces, by groups of characters."""
    pieces = split_long(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.split(line, SENTENCE_END))
    pieces = split_long(pieces, lambda sentence: content_parts(sentence, " ", PIECE_WORDS))
    pieces = split_long(pieces, lambda group: F.when(F.contains(F.trim(group), F.lit(" ")), F.array(group))
                        .otherwise(content_parts(group, "", PIECE_CHARS)))
    pieces = F.filter(F.transform(pieces, lambda piece: F.trim(piece)), lambda piece: piece != "")
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def place_sql(digest: str, part: int, third: int) -> str:
    """A digest's cell in one third of a table."""
    return f"(shiftrightunsigned({digest}, {part * PLACE_BITS}) & {(1 << PLACE_BITS) - 1}) % {third}"


def cells_sql(digests: str, cells: int) -> str:
    """The table of an array of digests, as a SQL expression."""
    third = cells // 3
    parts = (f"""transform(sequence(0, {third - 1}), c -> aggregate(filter({digests}, k -> {place_sql('k', part, third)} = c),
        named_struct('n', 0L, 'digest', 0L, 'check', 0L),
        (a, k) -> named_struct('n', a.n + 1L, 'digest', a.digest ^ k, 'check', a.check ^ xxhash64(k))))""" for part in range(3))
    return f"concat({', '.join(parts)})"


def difference_sql(digests: str, cells: int) -> str:
    """How many digests two texts don't share, from an array of the digests of
    both. Subtracting tables is an exclusive or, so the cells of both texts are
    mixed into one table, where shared digests cancel out; it is then peeled.
    Null if cells remain that hold several digests."""
    third = cells // 3

    def placed(digest: str) -> str:
        places = ", ".join(f"'p{part}', {part * third} + {place_sql(digest, part, third)}" for part in range(3))
        return f"named_struct('digest', {digest}, 'check', xxhash64({digest}), {places})"

    def mixed(keys: str, start: str, fits: str) -> str:
        return f"""aggregate({keys}, {start}, (a, k) -> if({fits},
            named_struct('i', a.i, 'digest', a.digest ^ k.digest, 'check', a.check ^ k.check), a))"""

    table = ", ".join(f"""transform(sequence({part * third}L, {(part + 1) * third - 1}L), i -> {
        mixed('keys', "named_struct('i', i, 'digest', 0L, 'check', 0L)", f'k.p{part} = i')})""" for part in range(3))
    # A cell whose check fits its digest holds that digest alone.
    single = f"""transform(array_distinct(transform(
        filter(s.cells, x -> x.check = xxhash64(x.digest)), x -> x.digest)), d -> {placed('d')})"""
    peeled = mixed("p", "x", "k.p0 = x.i or k.p1 = x.i or k.p2 = x.i")
    # One-element arrays bind the placed digests and a round's single ones to names.
    step = f"""if(size(s.cells) = 0, s, transform(array({single}), p -> if(size(p) = 0, s, named_struct(
        'cells', filter(transform(s.cells, x -> {peeled}), x -> x.digest != 0), 'found', s.found + size(p))))[0])"""
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', filter(transform(array(transform({digests}, d -> {placed('d')})),
        keys -> concat({table}))[0], x -> x.digest != 0), 'found', 0), (s, r) -> {step}, s -> if(size(s.cells) > 0, null, s.found))"""


def groups_sql(digests: str) -> str:
    """The digests of two texts in groups of about ``GROUP_DIGESTS`` a text. They
    are split twice, so no digest is looked at once per group."""
    side = f"cast(ceil(sqrt(size({digests}) / {2 * GROUP_DIGESTS})) as int)"
    key = f"shiftrightunsigned(k, {3 * PLACE_BITS})"

    def split(whole: str, key: str, name: str) -> str:
        return f"transform(sequence(0, side - 1), {name} -> filter({whole}, k -> {key} % side = {name}))"

    # A one-element array binds the number of parts to a name.
    return f"""transform(array({side}), side -> flatten(transform({split(digests, key, 'g')},
        u -> {split('u', f'({key} div side)', 'h')})))[0]"""


def fingerprint(digests: str) -> Column:
    """The table of the digest column as hex text, 34 digits a cell."""
    return F.expr(f"""array_join(transform({cells_sql(digests, CELLS)},
        x -> concat(lpad(hex(x.n % 256), 2, '0'), lpad(hex(x.digest), 16, '0'), lpad(hex(x.check), 16, '0'))), '')""")


def likeness(left: str, right: str) -> Column:
    """Share of digests that two digest columns have in common, from 0 to 1;
    1 for two texts without paragraphs.

    Texts of few digests are compared by their fingerprints. Longer ones work in
    groups of digests, so they cost in proportion to their length. If peeling
    fails, larger tables are tried, and should the largest fail too, the digests
    are compared directly.
    """
    # Neither text repeats a digest, so those of both that occur once differ.
    direct = "2 * size(array_distinct(v)) - size(v)"
    tries = ", ".join(difference_sql("v", cells) for cells in GROUP_CELLS)
    grouped = f"aggregate(transform({groups_sql('both')}, v -> coalesce({tries}, {direct})), 0, (a, n) -> a + n)"
    differing = f"coalesce(if(size(both) <= {CELLS}, {difference_sql('both', CELLS)}, null), {grouped})"
    return F.expr(f"""transform(array(concat({left}, {right})),
        both -> if(size(both) = 0, 1D, 1D - {differing} / size(both)))[0]""")
