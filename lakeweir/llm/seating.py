"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the number of tables per dish, so each dish's table count is
sampled in a single step. The unnormalized probability of `t` tables for `c` customers is `S(c, t) * w ** t`, where `S`
is the generalized Stirling number that sums over their arrangements (Teh, 2006; Buntine and Hutter, 2010), and `w` is
the weight of a new table serving that dish.
"""

import math

import numpy as np

from lakeweir.llm.arrays import run_start_mask

MAX_EXACT_CUSTOMERS = 256

# Grid of candidate values for the strength parameter, with a uniform prior over the grid.
STRENGTHS = np.geomspace(0.1, 1e6, 57)


def sample_tables(
    customers: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts per dish: exactly up to `MAX_EXACT_CUSTOMERS` customers, by normal approximation above."""
    tables = np.ones(len(customers), np.int64)
    new_table_weights = np.maximum(new_table_weights, 1e-30, dtype=np.float64)
    log_stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount)
    exact_indices = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_indices = exact_indices[np.argsort(customers[exact_indices], kind="stable")]
    for dishes in np.split(
        exact_indices, np.flatnonzero(run_start_mask(customers[exact_indices]))
    )[1:]:
        count = int(customers[dishes[0]])
        log_weights = log_stirling[count, 1 : count + 1, None] + np.arange(count)[
            :, None
        ] * np.log(new_table_weights[dishes])
        cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cumulative < rng.random(len(dishes)) * cumulative[-1]).sum(
            axis=0
        )
    approx_indices = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    mean, variance = _asymptotic_moments(
        customers[approx_indices].astype(np.float64),
        new_table_weights[approx_indices],
        discount,
    )
    tables[approx_indices] = np.rint(rng.normal(mean, np.sqrt(variance))).clip(
        1, customers[approx_indices]
    )
    return tables


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return `log S` indexed by [customers, tables]. In the recurrence, each customer opens a table or joins one."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = log_stirling[1, 1] = 0
    for n in range(1, max_customers):
        existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(existing_table_term, -np.inf)
        )
    return log_stirling


def strength_log_likelihoods(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the log-likelihood of each value in `STRENGTHS`, up to a constant. Results are additive over restaurants."""
    return _log_rising_factorial(STRENGTHS / discount, tables) - _log_rising_factorial(
        STRENGTHS, customers
    )


def _log_rising_factorial(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    distinct, counts = np.unique(lengths, return_counts=True)
    return (
        (log_gamma(bases[:, None] + distinct) - log_gamma(bases + 1)[:, None]) * counts
    ).sum(axis=1)


def _asymptotic_moments(
    customers: np.ndarray, new_table_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table counts.

    Uses the saddle point `z` of the generating function `exp(w / d * (1 - (1 - z) ** d))`, where `w` is the new-table
    weight and `d` is the discount.
    """
    low = np.full(len(customers), -200.0)
    high = np.full(len(customers), 200.0)
    for _ in range(45):
        log_odds = (low + high) / 2
        z = 1 / (1 + np.exp(-log_odds))
        one_minus_z = 1 / (1 + np.exp(log_odds))
        below_target = new_table_weights * z * one_minus_z ** (discount - 1) < customers
        low = np.where(below_target, log_odds, low)
        high = np.where(below_target, high, log_odds)
    mean = new_table_weights / discount * (1 - one_minus_z**discount)
    # Correct for the first table, which always exists but is missing from the asymptotic mean.
    return mean + 1 - mean / customers, np.maximum(
        mean - customers / (1 + (1 - discount) * z / one_minus_z), 0
    )
