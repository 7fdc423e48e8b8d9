"""Statistical randomness tests for tokens, implemented as column expressions.

Under the null hypothesis, the symbols are independent and uniform over the alphabet of the token's
encoding. This holds for generated keys, but not for identifiers, paths or counters.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstrata.llm.columns import evaluate_once

# Alphabets used to encode keys, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "_-",
}
ALPHANUMERIC_CLASSES = ("[0-9]", "[A-Z]", "[a-z]")
SYMBOL_CLASSES = (*ALPHANUMERIC_CLASSES, "[+/_-]")


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest alphabet that contains all of the token's symbols.

    Returns null if no alphabet matches, and for plain words and numbers: tokens with fewer than
    two of the classes digits, uppercase letters and lowercase letters.
    """
    n_classes = sum(
        token.rlike(pattern).cast("int") for pattern in ALPHANUMERIC_CLASSES
    )
    matches = [
        F.when(token.rlike(f"^[{symbols}]+$"), name)
        for name, symbols in ALPHABETS.items()
    ]
    return F.when(n_classes >= 2, F.coalesce(*matches))


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct with the p-values of the four tests: symbols, classes, runs and serial."""
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )

    def run_for_alphabet(alphabet: Column) -> Column:
        size = F.length(alphabet)

        def standardise(symbol: Column) -> Column:
            return (F.instr(alphabet, symbol) - (size + 1) / 2) / F.sqrt(
                (size * size - 1) / 12
            )

        def compute_p_values(products: Column) -> Column:
            return F.struct(
                _symbol_frequency_test(token, alphabet).alias("symbols"),
                _class_frequency_test(token, alphabet).alias("classes"),
                _runs_test(products).alias("runs"),
                _serial_correlation_test(products).alias("serial"),
            )

        values = F.transform(F.split(token, ""), standardise)
        return evaluate_once(
            evaluate_once(values, _adjacent_products), compute_p_values
        )

    return evaluate_once(alphabets[encoding], run_for_alphabet)


def combined_p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values using the Bonferroni correction, since the tests are not independent."""

    def apply_bonferroni(results: Column) -> Column:
        p_values = [results[name] for name in ("symbols", "classes", "runs", "serial")]
        return F.least(F.lit(1.0), len(p_values) * F.least(*p_values))

    return evaluate_once(run_randomness_tests(token, encoding), apply_bonferroni)


def _symbol_frequency_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on symbol frequencies to detect excessive repetition."""
    expected = F.length(token) / F.length(alphabet)

    def compute_term(symbol: Column) -> Column:
        return _pearson_term(
            F.length(token) - F.length(F.replace(token, symbol)), expected
        )

    return evaluate_once(
        F.transform(F.split(alphabet, ""), compute_term), _chi_squared_p_value
    )


def _class_frequency_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character class frequencies, which has power even on short tokens."""

    def compute_term(pattern: str) -> Column:
        class_prob = F.regexp_count(alphabet, F.lit(pattern)) / F.length(alphabet)
        return _pearson_term(
            F.regexp_count(token, F.lit(pattern)), class_prob * F.length(token)
        )

    return evaluate_once(
        F.filter(F.array(*map(compute_term, SYMBOL_CLASSES)), F.isnotnull),
        _chi_squared_p_value,
    )


def _adjacent_products(values: Column) -> Column:
    return F.transform(
        F.slice(values, 2, F.size(values)), lambda value, i: value * values[i]
    )


def _runs_test(products: Column) -> Column:
    """Test runs in the lower and upper halves of the alphabet.

    Under the null hypothesis, each adjacent pair of symbols ends a run with probability 1/2.
    """
    n_pairs = F.size(products)
    n_sign_changes = F.size(F.filter(products, lambda product: product < 0))
    return 2 * _normal_upper_tail(F.abs(2 * n_sign_changes - n_pairs) / F.sqrt(n_pairs))


def _serial_correlation_test(products: Column) -> Column:
    """Test for correlation between adjacent symbols (lag-1 autocorrelation)."""
    return 2 * _normal_upper_tail(
        F.abs(_array_sum(products)) / F.sqrt(F.size(products))
    )


def _pearson_term(observed: Column, expected: Column) -> Column:
    return F.try_divide(F.pow(observed - expected, 2), expected)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_p_value(terms: Column) -> Column:
    """Return the p-value for the Pearson terms, using the Wilson-Hilferty approximation."""
    dof = F.size(terms) - 1
    variance = 2 / (9 * dof)
    z = (F.cbrt(_array_sum(terms) / dof) - 1 + variance) / F.sqrt(variance)
    return evaluate_once(
        z,
        lambda z: F.when(z < 0, 1 - _normal_upper_tail(-z)).otherwise(
            _normal_upper_tail(z)
        ),
    )


def _normal_upper_tail(z: Column) -> Column:
    """Return P(Z > z) for a standard normal Z and z >= 0, using Lin's approximation (1989)."""
    return evaluate_once(z, lambda z: 0.5 * F.exp(-0.717 * z - 0.416 * z * z))
