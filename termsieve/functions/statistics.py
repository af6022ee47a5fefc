"""Statistics for the 2x2 contingency table of a term and a label."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Products of two counts up to this size, and differences of such products, fit in 64 bits.
_MAX_INT32_COUNT = 2**31 - 1

# The tail probability uses a power series below this score and a continued fraction otherwise.
# With this many iterations, both are accurate to about 13 digits at the threshold.
_POWER_SERIES_THRESHOLD = 8.0
_P_VALUE_ITERATIONS = 50


class ContingencyTable:
    """A 2x2 contingency table of reviews by term presence and label, defined by four counts.

    ``n_tc`` reviews have both the term and the label, ``n_t`` the term, ``n_c`` the label, and
    ``n_docs`` is the total. Each argument is a bigint column or its name.
    """

    def __init__(
        self,
        n_tc: Column | str = "n_tc",
        n_t: Column | str = "n_t",
        n_c: Column | str = "n_c",
        n_docs: Column | str = "n_docs",
    ) -> None:
        self.n_tc, self.n_t, self.n_c, self.n_docs = (
            F.col(count) if isinstance(count, str) else count
            for count in (n_tc, n_t, n_c, n_docs)
        )

    @cached_property
    def cells(self) -> dict[str, Column]:
        """Cell counts: ``a`` (both), ``b`` (term only), ``c`` (label only) and ``d`` (neither)."""
        return {
            "a": self.n_tc,
            "b": self.n_t - self.n_tc,
            "c": self.n_c - self.n_tc,
            "d": self.n_docs - self.n_t - self.n_c + self.n_tc,
        }

    @cached_property
    def is_scorable(self) -> Column:
        """Whether all marginal totals are positive; the statistics are undefined otherwise."""
        return (F.least(self.n_t, self.n_c) > 0) & (
            F.greatest(self.n_t, self.n_c) < self.n_docs
        )

    @cached_property
    def excess(self) -> Column:
        """``n_docs * n_tc - n_t * n_c``, whose sign gives the direction of the association.

        To avoid catastrophic cancellation for weakly associated terms, the products are subtracted
        exactly before casting to double. Decimals are used where 64-bit integers could overflow.
        """
        counts = (self.n_docs, self.n_tc, self.n_t, self.n_c)

        def compute_excess(
            n_docs: Column, n_tc: Column, n_t: Column, n_c: Column
        ) -> Column:
            return (n_docs * n_tc - n_t * n_c).cast("double")

        fits_int32 = F.greatest(*map(F.abs, counts)) <= _MAX_INT32_COUNT
        decimal_fallback = compute_excess(
            *(count.cast("decimal(19,0)") for count in counts)
        )
        return F.when(fits_int32, compute_excess(*counts)).otherwise(decimal_fallback)

    @cached_property
    def chi2(self) -> Column:
        """Pearson's chi-square statistic, without continuity correction."""
        # A perfect association scores n_docs; floating point could overshoot that upper bound.
        is_perfect = (self.n_tc == self.n_t) & (self.n_tc == self.n_c)
        score = F.try_divide(self.n_docs * F.pow(self.excess, 2), self._margin_product)
        return F.when(is_perfect, self.n_docs.cast("double")).otherwise(score)

    @property
    def phi(self) -> Column:
        """The Pearson correlation between the term and label indicators."""
        return F.try_divide(self.excess, F.sqrt(self._margin_product))

    @property
    def pmi(self) -> Column:
        """Pointwise mutual information: the logarithm of observed over expected ``n_tc``."""
        scaled_expected = self.n_t.cast("double") * self.n_c
        relative_excess = self.excess / scaled_expected
        ratio = self.n_tc.cast("double") * self.n_docs / scaled_expected
        return F.when(relative_excess > -0.5, F.log1p(relative_excess)).otherwise(
            F.ln(ratio)
        )

    @property
    def log_odds(self) -> Column:
        """The log odds ratio, with 0.5 added to each cell (Haldane-Anscombe) to keep it finite."""
        a, b, c, d = (cell + 0.5 for cell in self.cells.values())
        return F.ln(a * d / (b * c))

    @property
    def information_gain(self) -> Column:
        """The mutual information of term and label, in nats."""
        total = self.n_docs.cast("double")
        margin_products = [
            row_total.cast("double") * column_total
            for row_total in (self.n_t, self.n_docs - self.n_t)
            for column_total in (self.n_c, self.n_docs - self.n_c)
        ]
        return sum(
            F.when(
                cell > 0, cell / total * F.ln(cell * total / margin_product)
            ).otherwise(0.0)
            for cell, margin_product in zip(
                self.cells.values(), margin_products, strict=True
            )
        )

    @cached_property
    def _margin_product(self) -> Column:
        def multiply_by_complement(count: Column) -> Column:
            return count.cast("double") * (self.n_docs - count)

        return multiply_by_complement(self.n_t) * multiply_by_complement(self.n_c)


def share_at_least(count_col: str, total_col: str, share: Fraction) -> Column:
    """Test ``count_col / total_col >= share`` in integer arithmetic, to avoid rounding errors."""
    return F.col(count_col) * share.denominator >= F.col(total_col) * share.numerator


def share_at_most(count_col: str, total_col: str, share: Fraction) -> Column:
    """Test ``count_col / total_col <= share`` in integer arithmetic, to avoid rounding errors."""
    return F.col(count_col) * share.denominator <= F.col(total_col) * share.numerator


def chi_square_p_value(chi2: Column) -> Column:
    """Compute the p-value for one degree of freedom, which is ``erfc(sqrt(chi2 / 2))``.

    Spark has no error function, so this uses its power series and continued fraction expansions
    (Abramowitz and Stegun 7.1.6 and 7.1.14). The latter keeps its relative accuracy far into the
    tail, where ``1 - CDF`` would round to zero.
    """
    x = F.sqrt(chi2 / 2)
    density = F.exp(-chi2 / 2) / math.sqrt(math.pi)
    descending_indices = F.sequence(F.lit(_P_VALUE_ITERATIONS), F.lit(1))
    series = F.aggregate(
        descending_indices, F.lit(1.0), lambda acc, n: 1 + acc * chi2 / (2 * n + 1)
    )
    fraction = F.aggregate(descending_indices, x, lambda acc, n: x + n / (2 * acc))
    return F.when(
        chi2 < _POWER_SERIES_THRESHOLD, 1 - 2 * x * density * series
    ).otherwise(density / fraction)
