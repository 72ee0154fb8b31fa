"""Quality rules: a table of thresholds over length, symbol, stop-word and line ratios.

The measures and the rules are plain column expressions, so Spark evaluates them in
one projection without user functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in that is for on with "
    "der die und den von zu das mit dem ist ein "
    "le la les de des et un une du que est "
    "el los las y en por una del se no con"
).split()

#: (measure, least, most): a document is kept if each measure lies within its bounds; null is unbounded.
RULES = [
    ("mean_word_length", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
]

_SPACES = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"


def counts(text: Column) -> dict[str, Column]:
    """Counts over the whole text; a null text counts as empty. The words column is an array."""
    text = F.coalesce(text, F.lit(""))
    return {
        "words": F.array_remove(F.split(text, _SPACES), ""),
        "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")),
        "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, _SPACES, "")).cast("long"),
    }


def marked_windows(words: Column, bits: Column, width: int) -> Column:
    """One number for each window of `width` words, sorted: a hash of the window above the window's place, which takes `bits` bits."""
    last = F.size(words) - width
    mark = lambda i: F.call_function("shiftleft", F.xxhash64(*[F.get(words, i + k) for k in range(width)]), bits).bitwiseOR(i)
    return F.when(last > 0, F.sort_array(F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), mark))).otherwise(F.array().cast("array<bigint>"))


def place_bits(words: Column) -> Column:
    """Bits for a place in the text; at least 44 bits of hash remain in texts of up to a million words."""
    return F.length(F.bin(F.size(words)))


def repeated_words(windows: Column, bits: Column, width: int) -> Column:
    """Words that lie in a window which the text has twice or more, from `marked_windows`.

    Equal windows are neighbours there. Each of their places adds the words up to the next one, `width` at most.
    """
    same = lambda x, y: F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0
    repeated = F.filter(windows, lambda x, i: same(x, F.get(windows, i + 1)) | same(x, F.get(windows, i - 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x - F.call_function("shiftleft", F.call_function("shiftright", x, bits), bits)))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).cast("long").alias("last"))
    return F.aggregate(places, start, lambda s, i: F.struct((s["n"] + F.least(F.lit(width), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])


def measure(docs: DataFrame, window: int = 3) -> DataFrame:
    """`docs` (text) with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the measures that RULES names.

    Words are runs of anything but ASCII white space. Without words all counts and
    ratios are 0. Columns of these names in `docs` are replaced; other columns and
    repeated rows are kept.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *(r[0] for r in RULES)]
    docs = docs.drop(*names)
    # Each step is a projection of its own, so that no array is made twice.
    found = docs.select("*", *[c.alias(f"_{k}") for k, c in counts(F.col("text").cast("string")).items()])
    words = F.col("_words")
    n = F.size(words)
    found = found.withColumn("_bits", place_bits(words))
    found = found.withColumn("_windows", marked_windows(words, F.col("_bits"), window))
    n_lines = F.size("_lines")
    stops = F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))
    n_dup = (n_lines - F.size(F.array_distinct("_lines"))).cast("long")
    ratio = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    measures = F.struct(
        n.cast("long").alias("n_words"), F.col("_word_chars").alias("word_chars"), F.col("_n_symbols").alias("n_symbols"),
        n_dup.alias("n_dup_lines"), repeated_words(F.col("_windows"), F.col("_bits"), window).alias("n_repeat_words"),
        ratio(F.col("_word_chars"), n).alias("mean_word_length"), ratio(F.col("_n_symbols"), n).alias("symbols_per_word"),
        ratio(stops, n).alias("stop_word_share"), ratio(n_dup, n_lines).alias("duplicate_line_share"),
    )
    # A generated row keeps later filters from being pushed below, where each would compute all measures anew.
    return found.select(*docs.columns, F.inline(F.array(measures)))


def verdict(rules: list[tuple[str, float | None, float | None]] = RULES) -> Column:
    """True where all rules hold."""
    checks = [F.col(name) >= least for name, least, _ in rules if least is not None]
    checks += [F.col(name) <= most for name, _, most in rules if most is not None]
    kept = F.lit(True)
    for check in checks:
        kept = kept & check
    return kept


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, rules: list[tuple[str, float | None, float | None]] = RULES) -> DataFrame:
    """`docs` with the measures, base_failed and kept.

    base_failed: fewer than `min_words` words, or more than `max_repeat_percent` of them
    in repeated three-word windows. kept: neither that nor against any of `rules`.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measure(docs.drop("base_failed", "kept")).withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
