"""Secret scans: known credential shapes, and strings whose characters look random.

Random-looking strings are found by sliding-window Shannon entropy: for every
candidate string, character counts of a fixed-width window are updated as it
moves, and the highest entropy is held against the limit of the candidate's
character class.  Known harmless shapes are suppressed.  Everything runs as
Spark column expressions within the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.llm.text import bind, packed, read_documents, unpacked

#: Kind, pattern, the group whose length counts, and its least length.
SHAPES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)
KINDS = ("assign", "access", "hex", "entropy")
#: A run of characters that keys and tokens are written in, long enough to judge, with a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}"
WIDTH = 20
#: Windows of a long string that are looked at together, as finding a character takes time in its place.
SECTION = 1000
#: Character classes from narrow to wide, with the bits a character at which a window counts as
#: random: what 95 % of the windows of random strings of that class reach.
CLASSES = (("0-9", 2.64), ("0-9a-f", 3.04), ("0-9A-F", 3.04), ("0-9a-fA-F", 3.27), ("a-z2-7", 3.48), ("A-Z2-7", 3.48),
           ("0-9a-z", 3.54), ("0-9A-Z", 3.54), (r"A-Za-z0-9+/_=\-", 3.78))
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Harmless shapes: UUIDs, and words or numbers joined by separators.  Possessive repeats (``++``) keep
#: long strings off the stack.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^(?:[A-Za-z]{1,12}|[0-9]{1,8})?(?:[-_/=+]++(?:[A-Za-z]{1,12}|[0-9]{1,8})?)++$")
#: Placeholders, which clear only the windows that they touch.
PLACEHOLDER = r"(?i)example|placeholder|changeme|x{4,}|0{8,}|1234567890"


def _entropy(string: Column, alphabet: str = ALPHABET) -> Column:
    """Highest entropy (bits a character) of the string's windows of WIDTH characters.

    The state is the count of every character in the window and the sum of
    ``count * log2(count)``; a step adds the entering character and removes the
    leaving one.
    """
    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def step(state: Column, i: Column) -> Column:
        def place(at: Column) -> Column:
            return F.instr(F.lit(alphabet), F.substring(string, at, F.lit(1)))
        return bind(F.struct(place(i).alias("enter"),
                             F.when(i > WIDTH, place(i - WIDTH)).otherwise(0).alias("leave")),
                    lambda move: _moved(state, move, i, weight))

    zero = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"),
                    F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), zero, step, lambda s: s["best"])


def _moved(state: Column, move: Column, i: Column, weight) -> Column:
    entering = F.get(state["counts"], move["enter"])
    without = F.transform(state["counts"], lambda n, at: n + (at == move["enter"]).cast("int"))
    leaving = F.when(move["leave"] > 0, F.get(without, move["leave"])).otherwise(0)
    total = (state["sum"] + weight(entering + 1) - weight(entering)
             + F.when(move["leave"] > 0, weight(leaving - 1) - weight(leaving)).otherwise(0.0))
    counts = F.transform(state["counts"], lambda n, at: n + (at == move["enter"]).cast("int")
                         - ((at == move["leave"]) & (move["leave"] > 0)).cast("int"))
    entropy = F.lit(WIDTH).cast("double")
    return bind(total, lambda t: F.struct(
        counts.alias("counts"), t.alias("sum"),
        F.when(i >= WIDTH, F.greatest(state["best"], F.log2(entropy) - t / WIDTH))
        .otherwise(state["best"]).alias("best")))


def looks_random(string: Column) -> Column:
    """Whether a window free of placeholders reaches its class's entropy and no harmless shape fits.

    The class is that of the piece between placeholders in which the window lies.
    """
    def random(piece: Column) -> Column:
        limit = F.lit(CLASSES[-1][1])
        for letters, bits in reversed(CLASSES[:-1]):
            limit = F.when(piece.rlike(f"^[{letters}]+$"), bits).otherwise(limit)
        sections = F.sequence(F.lit(1), F.length(piece), F.lit(SECTION))
        return F.when((F.length(piece) >= WIDTH) & piece.rlike("[0-9]"), F.exists(sections, lambda at: _entropy(
            F.substring(piece, at, F.lit(SECTION + WIDTH - 1))) >= limit)).otherwise(False)

    harmless = F.lit(False)
    for shape in ALLOWED:
        harmless = harmless | string.rlike(shape)
    return F.when(harmless, False).otherwise(F.exists(F.split(string, PLACEHOLDER), random))


def _spans(text: Column, pattern: str, kind: str, good) -> Column:
    """Matches of a pattern as (start, place of the kind, end), in code points.

    The pieces between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    pieces, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.slice(pieces, F.lit(1), F.size(found)), F.zip_with(found, good(text), lambda m, ok: F.struct(
        F.length(m).alias("length"), ok.alias("ok"))),
        lambda piece, m: F.struct(F.length(piece).alias("gap"), m["length"].alias("length"), m["ok"].alias("ok")))
    span = "array<struct<start:int,kind:int,end:int>>"
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        one = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                               (start + m["length"]).alias("end"))).cast(span)
        return F.struct((start + m["length"]).alias("at"),
                        F.when(m["ok"], F.concat(state["spans"], one)).otherwise(state["spans"]).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(steps, zero, step, lambda s: s["spans"])).otherwise(F.array().cast(span))


def _shape_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    if group == 0 and pattern.endswith("]+"):
        # A run of one character set: asking for its least length finds the same runs.
        fixed = len(pattern) - len(pattern.lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        pattern = f"{pattern[:-1]}{{{least - fixed},}}"
    return _spans(text, pattern, kind, lambda t: F.transform(
        F.regexp_extract_all(t, F.lit(pattern), F.lit(group)), lambda m: F.length(m) >= least))


def _outside(spans: Column, known: Column) -> Column:
    """The parts of the spans that no known span covers; both are in ascending order."""
    def parts(span: Column) -> Column:
        none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

        def part(start: Column, end: Column) -> Column:
            return F.when(start < end, F.array(F.struct(
                start.alias("start"), span["kind"].alias("kind"), end.alias("end")))).otherwise(none)

        def step(state: Column, k: Column) -> Column:
            return F.struct(F.greatest(state["at"], k["end"]).alias("at"), F.concat(
                state["parts"], part(state["at"], F.least(k["start"], span["end"]))).alias("parts"))
        zero = F.struct(span["start"].alias("at"), none.alias("parts"))
        return F.aggregate(known, zero, step, lambda s: F.concat(s["parts"], part(s["at"], span["end"])))
    return F.flatten(F.transform(spans, parts))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``base`` (spans of the known shapes) and ``spans`` (those and random-looking strings).

    Spans are (start, kind, end) in code points, end exclusive, by start and
    then kind; of a random-looking string that overlaps known shapes, the parts
    outside them are spans.  A NULL or empty text has none.  Rows are
    independent, so repeated rows and extra columns pass through.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.sort_array(F.concat(*[_shape_spans(text, *shape) for shape in SHAPES]))
    extra = _spans(text, CANDIDATE, "entropy", lambda t: F.transform(
        F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0)), looks_random))
    return (docs.withColumns({"base": base, "_extra": extra})
            .withColumn("spans", F.sort_array(F.concat("base", _outside(F.col("_extra"), F.col("base"))))).drop("_extra"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every found secret in the texts by a mark; texts without one stay as they are."""
    def step(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate("spans", zero, step, lambda s: F.concat(
        s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return unpacked(find_secrets(packed(docs)).withColumn(
        "text", F.when(F.size("spans") > 0, cleaned).otherwise(F.col("text"))), docs)


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every stored document: counts per known shape, a digest of those, and all spans."""
    found = find_secrets(read_documents(spark, tables_dir).select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size(kinds) - F.size(F.array_remove(kinds, place))).cast("long")
              for place, kind in enumerate(KINDS[:3])}
    return found.select("doc_id", *[c.alias(name) for name, c in counts.items()],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
