"""Statistical tests of whether a token looks like encoded random bytes. Only DataFrame functions are used."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    cbrt,
    coalesce,
    col,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log2,
    regexp_replace,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

# Maps each encoding to its detection regex and its alphabet in value order. The first match is used.
ENCODINGS = {
    "hex": ("[0-9a-f]+", digits + "abcdef"),
    "upper_hex": ("[0-9A-F]+", digits + "ABCDEF"),
    "base32": ("(?=.*[2-7])[A-Z2-7]+", ascii_uppercase + "234567"),
    "base36": ("(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": ("(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": ("[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": (".+", ascii_uppercase + ascii_lowercase + digits + "+/"),
}
# Candidate minimum p-values for classifying a token as random. The lowest misses only one random token in 1,000.
P_VALUE_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.3, 0.4, 0.5)

_SYMBOL_CLASSES = ("0-9", "A-Z", "a-z", "+/")


def with_randomness_p_value(df: DataFrame) -> DataFrame:
    """Add the inferred `encoding` and the `p_value` of each `token`, a string of two or more base64 characters.

    Four tests check that the symbols are uniform and independent: chi-squared tests on symbols and on character
    classes, a runs test around the alphabet's midpoint, and a serial correlation test. The smallest p-value gets
    a Sidak correction for multiple testing, so it is near 0 for words and uniformly distributed for random keys.
    """
    symbols = col("_symbols")
    alphabet = col("_alphabet")
    values = col("_values")
    encoding_cases = (
        when(symbols.rlike(f"^{pattern}$"), name)
        for name, (pattern, _) in ENCODINGS.items()
    )
    alphabets = create_map(
        *(lit(item) for name, (_, chars) in ENCODINGS.items() for item in (name, chars))
    )
    centred = transform(
        split(symbols, ""),
        lambda symbol: instr(alphabet, symbol) - (F.length(alphabet) + 1) / 2,
    )
    p_values = [
        _symbol_uniformity_test(symbols, alphabet),
        _class_uniformity_test(symbols, alphabet),
        _runs_test(values),
        _serial_correlation_test(values, alphabet),
    ]
    return (
        df.withColumn("_symbols", translate("token", "-_", "+/"))
        .withColumn("encoding", coalesce(*encoding_cases))
        .withColumn("_alphabet", alphabets[col("encoding")])
        .withColumn("_values", centred)
        .withColumn("p_value", 1 - F.pow(1 - least(*p_values), len(p_values)))
        .drop("_symbols", "_alphabet", "_values")
    )


def filter_random_tokens(
    df: DataFrame, false_discovery_rate: float, identity: Sequence[str] = ()
) -> DataFrame:
    """Return the rows classified as random at `false_discovery_rate`. Requires `encoding`, `length` and `p_value`.

    The tests have low power on short tokens, so each encoding and log2 length bucket has its own cutoff.
    Random tokens have uniform p-values, so the count above the highest cutoff estimates their number (Storey,
    2002). Any excess above a lower cutoff counts as false discoveries, and the lowest cutoff within the allowed
    rate is selected. The histogram covers all distinct tokens and has at most a few thousand rows.

    Rows with equal `identity` columns (all columns by default) are duplicates of one token. Duplicates are not
    independent tests, so they are counted once, and the cutoff is then applied to each of them.
    """
    stratum = ["encoding", "_length_class"]
    p_value_bin = greatest(
        *(when(col("p_value") >= cutoff, cutoff) for cutoff in P_VALUE_CUTOFFS)
    )
    binned = df.withColumns(
        {"_length_class": floor(log2("length")), "_reached": p_value_bin}
    )
    token_key = struct(*(identity or df.columns))
    distinct_tokens = (
        binned.where(col("_reached").isNotNull())
        .select(*stratum, "_reached", token_key)
        .distinct()
    )
    histogram = distinct_tokens.groupBy(*stratum, "_reached").count()

    window = Window.partitionBy(*stratum)
    top_bin_count = F.sum(
        when(col("_reached") == P_VALUE_CUTOFFS[-1], col("count")).otherwise(0)
    ).over(window)
    # Add two standard deviations so that sampling noise in a small stratum does not hide real secrets.
    expected = (
        F.pow(sqrt(top_bin_count + 1) + 1, 2)
        * (1 - col("_reached"))
        / (1 - P_VALUE_CUTOFFS[-1])
    )
    observed = F.sum("count").over(window.orderBy(desc("_reached")))
    eligible = histogram.withColumn("rate", 1 - expected / observed).where(
        col("rate") <= false_discovery_rate
    )
    cutoffs = eligible.groupBy(*stratum).agg(F.min("_reached").alias("_cutoff"))
    return (
        binned.join(broadcast(cutoffs), stratum)
        .where("_reached >= _cutoff")
        .select(*df.columns)
    )


def _symbol_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    length = F.length(symbols)
    alphabet_size = F.length(alphabet)
    counts = transform(
        split(alphabet, ""), lambda symbol: length - F.length(replace(symbols, symbol))
    )
    sum_of_squares = aggregate(
        counts, lit(0.0), lambda acc, count: acc + F.pow(count, 2)
    )
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(symbols: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on digit, uppercase, lowercase and punctuation counts, for more power on short tokens."""
    length = F.length(symbols)
    statistic = lit(0.0)
    num_classes = lit(0)
    for chars in _SYMBOL_CLASSES:
        observed, class_size = (
            F.length(regexp_replace(text, f"[^{chars}]+", ""))
            for text in (symbols, alphabet)
        )
        statistic += coalesce(
            try_divide(F.pow(observed, 2), class_size / F.length(alphabet) * length),
            lit(0.0),
        )
        num_classes += signum(class_size)
    return _chi_squared_tail(statistic - length, num_classes - 1)


def _runs_test(values: Column) -> Column:
    """Return the runs test p-value. Alphabet sizes are even, so each random symbol ends a run with probability 1/2."""
    excess_sign_changes = _sum_over_neighbours(values, lambda product: -signum(product))
    return 2 * _normal_tail(F.abs(excess_sign_changes) / sqrt(size(values) - 1))


def _serial_correlation_test(values: Column, alphabet: Column) -> Column:
    variance = (F.pow(F.length(alphabet), 2) - 1) / 12
    lag_product_sum = _sum_over_neighbours(values, lambda product: product)
    return 2 * _normal_tail(F.abs(lag_product_sum) / variance / sqrt(size(values) - 1))


def _sum_over_neighbours(values: Column, term_fn: Callable[[Column], Column]) -> Column:
    num_pairs = size(values) - 1
    products = zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), lambda x, y: x * y
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + term_fn(product))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper tail to within 0.00015 using the logistic fit of Bowling et al. (2009).

    Wrapping `z_score` in an array ensures that it is evaluated only once.
    """
    return transform(
        array(z_score), lambda z: 1 / (1 + exp(1.5976 * z + 0.07056 * F.pow(z, 3)))
    )[0]
