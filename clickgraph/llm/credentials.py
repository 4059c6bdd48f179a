"""Finding credentials in texts: known shapes, and strings that look random.

Known shapes are assignments to names such as ``password``, access key ids and
long hexadecimal strings. Other keys have no fixed shape but are random, so
every long token is put through tests of randomness for the alphabet it seems
to be written in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickgraph.llm.frames import let, running_sums, whole_text
from clickgraph.sources.tables import stored

#: Kind, pattern, the group whose length counts, and its least length.
SHAPES = [
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]

#: Tokens tested for randomness.
LONG_TOKEN = r"[A-Za-z0-9+/_-]{20,}"

#: Encodings by name: what a token must match, and the alphabet in its order.
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$", "0123456789abcdef"),
    "HEX": (r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", "0123456789ABCDEF"),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base36": (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "base32 lower": (r"^(?=.*[2-7])(?=.*[a-z])[a-z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    "base36 lower": (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    "base64": (
        r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ),
    "base64url": (
        r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9_-]+$",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    ),
}

#: Pairs of letters that are common in English, French, German and Spanish words.
COMMON_PAIRS = """
ab ac ad ag ai al am an ap ar as at au ay ba be bi bl bo br ca ce ch ci ck cl co cr ct da de di do du
ea ec ed ee ei el em en er es et eu ex fe fi fo fr ga ge gh gi go gr ha he hi ho ht ia ic id ie if ig il im in io ir is it iv
ke ki la ld le li ll lo ls lt ly ma me mi mm mo mp mu na nc nd ne ng ni no ns nt nu oc od of og ol om on oo op or os ot ou ov ow
pa pe ph pl po pr qu ra rc rd re ri rm ro rr rs rt ru ry sa sc se sh si so sp ss st su ta te th ti to tr ts tt tu ty
ub uc ue ul um un up ur us ut va ve vi wa we wi wo
""".split()
#: Share of such pairs among the pairs of letters in ordinary names and compounds, on the low side.
ORDINARY_SHARE = 0.75


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of start, end and value.

    Positions are in code points, the end exclusive; ``value`` is the group's
    text. They follow from the lengths of the matches and of the text between.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def place(matches: Column) -> Column:
        between = F.split(text, pattern, -1)
        sizes = F.zip_with(F.slice(between, F.lit(1), F.size(matches)), matches, lambda b, m: (F.length(b) + F.length(m)).cast("long"))
        values = matches if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        ends = let(sizes, lambda s: F.zip_with(running_sums(s), s, lambda before, size: before + size))
        return F.zip_with(
            F.zip_with(ends, matches, lambda end, m: F.struct((end - F.length(m)).alias("start"), end.alias("end"))),
            values,
            lambda span, value: F.struct(span["start"].alias("start"), span["end"].alias("end"), value.alias("value")),
        )

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return let(found, lambda m: F.when(F.size(m) == 0, none).otherwise(place(m)))


def _span(found: Column, rank: int, kind: str) -> Column:
    """A reported span; spans sort by their start, then by the rank of their kind."""
    return F.struct(found["start"].alias("start"), F.lit(rank).alias("rank"), found["end"].alias("end"), F.lit(kind).alias("kind"))


def _shape(text: Column, rank: int) -> Column:
    """The spans of one known shape."""
    kind, pattern, group, least = SHAPES[rank]
    long_enough = F.filter(find_all(text, pattern, group), lambda x: F.length(x["value"]) >= least)
    return F.transform(long_enough, lambda x: _span(x, rank, kind))


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds z, by a logistic fit."""
    z = F.least(F.greatest(z, F.lit(-15.0)), F.lit(15.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def nonrandom_chance(token: Column, alphabet: str) -> Column:
    """How probable it is that a random string looks as regular as this one.

    Three tests for a string drawn evenly from ``alphabet``: chi-squared on the
    letter counts, the number of runs in the upper and lower half of the
    alphabet, and the correlation of neighbouring letters. The least of the
    three, times three, bounds the joint error.
    """
    size = len(alphabet)
    n = F.length(token).cast("double")
    letters = F.array(*[F.lit(c) for c in alphabet])
    counts = F.transform(letters, lambda c: F.length(token) - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    chi2 = squares * size / n - n
    df = float(size - 1)
    # The cube root of chi-squared over its mean is close to normal.
    uneven = (F.pow(F.greatest(chi2, F.lit(1e-9)) / df, F.lit(1 / 3)) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5

    halves = F.translate(token, alphabet, "0" * (size // 2) + "1" * (size - size // 2))
    changes = F.regexp_count(halves, F.lit("01")) + F.regexp_count(halves, F.lit("10"))
    runs = F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)

    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
    products = let(
        codes, lambda v: F.aggregate(F.zip_with(v, F.slice(v, F.lit(2), F.size(v) - 1), lambda a, b: F.coalesce(a * b, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x)
    )
    serial = F.abs(products) / (F.sqrt(n - 1) * (size * size - 1) / 12)
    return F.least(F.lit(1.0), 3 * F.least(_upper_tail(uneven), 2 * _upper_tail(runs), 2 * _upper_tail(serial)))


def ordinary_chance(token: Column) -> Column:
    """How probable it is that an ordinary name has as few common pairs of letters as this one.

    Names in code, file paths and compounds are made of words, however they are joined.
    Where an upper-case letter follows a lower-case one or a digit, a new word may begin, and the pair doesn't count.
    """
    pairs = F.regexp_count(token, F.lit("(?=[A-Za-z][a-z]|[A-Z][A-Z])")).cast("double")
    common = F.regexp_count(token, F.lit(f"(?=(?i:{'|'.join(COMMON_PAIRS)}))(?=[A-Za-z][a-z]|[A-Z][A-Z])"))
    missing = pairs * ORDINARY_SHARE - common
    return F.when(pairs == 0, F.lit(0.0)).otherwise(_upper_tail(missing / F.sqrt(pairs * (ORDINARY_SHARE * (1 - ORDINARY_SHARE)))))


def _tested(text: Column) -> Column:
    """Long tokens in an inferred encoding, with their chances of being regular and of being ordinary."""

    def test(token: Column) -> Column:
        chance = F.lit(None).cast("double")
        for pattern, alphabet in reversed(ENCODINGS.values()):
            chance = F.when(token.rlike(pattern), nonrandom_chance(token, alphabet)).otherwise(chance)
        return chance

    tokens = F.transform(
        find_all(text, LONG_TOKEN),
        lambda x: F.struct(
            x["start"].alias("start"),
            x["end"].alias("end"),
            # Length class: 20-31 characters, 32-63, 64-127 and so on.
            F.floor(F.log2((x["end"] - x["start"]).cast("double"))).cast("int").alias("size"),
            test(x["value"]).alias("chance"),
            # Words can't be written in hexadecimal digits.
            F.when(x["value"].rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(0.0)).otherwise(ordinary_chance(x["value"])).alias("ordinary"),
        ),
    )
    return F.filter(tokens, lambda x: x["chance"].isNotNull())


def _cuts(tested: DataFrame, chance: str, rate: float) -> dict[int, float]:
    """For each length class, the largest ``chance`` that still counts as a discovery.

    The step-up rule of Benjamini and Hochberg within each class: at most
    ``rate`` of the tokens up to that chance are there by chance. Chances
    are first counted in bins, so the rule runs on a few rows.
    """
    bins = (
        tested.select(F.explode("tested").alias("t"))
        .groupBy(F.col("t.size").alias("size"), F.ceil(F.log2(F.greatest(f"t.{chance}", F.lit(1e-12))) * 8).alias("bin"))
        .count()
    )
    by_size = Window.partitionBy("size")
    ranked = bins.select(
        "size",
        F.pow(F.lit(2.0), F.col("bin") / 8).alias("chance"),
        F.sum("count").over(by_size.orderBy("bin")).alias("rank"),
        F.sum("count").over(by_size).alias("total"),
    )
    cuts = ranked.where(F.col("chance") * F.col("total") <= rate * F.col("rank")).groupBy("size").agg(F.max("chance").alias("cut"))
    # One row for each length class.
    return {row["size"]: row["cut"] for row in cuts.collect()}


def _cut(cuts: dict[int, float], size: Column) -> Column:
    """The cut of a length class; 0 for one without discoveries."""
    limit = F.lit(0.0)
    for known, value in cuts.items():
        limit = F.when(size == known, F.lit(value)).otherwise(limit)
    return limit


def find_secrets(docs: DataFrame, keep: list[str], text: str = "text", rate: float = 0.05) -> DataFrame:
    """The columns ``keep`` of each document and ``secrets``, its suspicious spans.

    ``secrets`` is an array of (start, rank, end, kind), in the order of the
    text: known shapes first where two begin together, then ``random``, a long
    token whose letters pass the tests of randomness. Tokens too regular for
    their length are set aside under a false-discovery rate of ``rate``. A
    token can be reported both for its shape and as random.

    Missing and empty texts have no spans. Repeated rows are all returned. The
    texts are read once; what is found is stored before the rates are set.
    """
    body = whole_text(text)
    shapes = [_shape(body, rank) for rank in range(len(SHAPES))]
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), F.concat(*shapes).alias("known"), _tested(body).alias("tested")
    )
    found = stored(found, "secrets")
    regular, strange = _cuts(found, "chance", rate), _cuts(found, "ordinary", rate)

    def suspicious(x: Column) -> Column:
        return (x["chance"] > _cut(regular, x["size"])) & (x["ordinary"] <= _cut(strange, x["size"]))

    random = F.transform(F.filter("tested", suspicious), lambda x: _span(x, len(SHAPES), "random"))
    return found.select("kept.*", F.array_sort(F.concat("known", random)).alias("secrets"))
