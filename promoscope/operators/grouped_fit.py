"""Many L2 logistic fits at once, one per bootstrap resample, by Newton steps.

Fitting hundreds of replicate models one after another would be mostly scheduling.
Here every Newton step is one distributed pass over the rows as they are: each task draws
the rows' weights in all replicates, sums the weighted gradients (and Hessians, if rows are
few) with NumPy, and Spark adds the partial sums. Only these sums reach the driver, which solves the small Newton systems and sends the new coefficients back in the
next pass's closure.

Objective per replicate r with weights w: sum_i w_i loss_i / W_r + ||slopes||^2 / (2 W_r),
W_r = sum_i w_i (C = 1 scaled by the resample size). Intercepts are not penalised.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promoscope.operators import newton

ROWS_AT_ONCE = 512
#: By how much the promised gain must fall from step to step while all replicates share a Hessian.
LEAST_FALL = 3
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def poisson_weights(row_seeds: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """How often each row is in each replicate of an ordinary bootstrap: independent Poisson(1)
    draws, one row of the result per seed and one column per replicate.

    The draws hash the row's seed and the replicate's number, so every pass over the data
    and every retried task sees the same resamples, and no list of drawn rows is kept."""
    with np.errstate(over="ignore"):
        z = row_seeds.astype(np.uint64)[:, None] + (replicates.astype(np.uint64) + np.uint64(1)) * _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    return np.searchsorted(_POISSON_CDF, (z >> np.uint64(11)) / 2.0 ** 53, side="right").astype(float)


def replicate_sums(rows: DataFrame, replicates: list[int], sums_of: Callable) -> dict[int, np.ndarray]:
    """For each replicate, the sum over all rows of ``sums_of(batch, replicates, weights)``, a vector
    that is additive over batches of rows. ``rows`` has a column row_seed."""
    numbers = np.array(sorted(replicates))

    def run(batches):
        total = None
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[i:i + ROWS_AT_ONCE]
                sums = sums_of(part, numbers, poisson_weights(part["row_seed"].to_numpy(), numbers))
                total = sums if total is None else total + sums
        if total is not None:
            yield pd.DataFrame({"replicate": numbers.astype("int32"), "v": list(total)})

    return newton.added_up(rows.mapInPandas(run, "replicate int, v array<double>"))


def class_scores(x: np.ndarray, betas: np.ndarray, n_classes: int) -> np.ndarray:
    """Linear scores of all models for some rows: class x row x model."""
    return x @ betas.reshape(len(betas), n_classes, -1).transpose(1, 2, 0)


def _gradients(x: np.ndarray, y: np.ndarray, w: np.ndarray, betas: np.ndarray, n_classes: int) -> np.ndarray:
    """Weighted gradient and loss of every model (a row of ``betas``, a column of ``w``) over some rows."""
    if n_classes == 0:
        eta = x @ betas.T
        e = np.exp(-np.abs(eta))
        p = np.where(eta >= 0, 1.0, e) / (1.0 + e)
        g = (w * (p - y[:, None])).T @ x
        loss = np.sum(w * (np.log1p(e) + np.maximum(eta, 0.0) - y[:, None] * eta), axis=0)
    else:
        z = class_scores(x, betas, n_classes)
        top = z.max(axis=0)
        z -= top
        np.exp(z, out=z)
        total = z.sum(axis=0)
        z *= w / total
        own = np.einsum("nc,nd->ncd", np.eye(n_classes)[y.astype(int)], x).reshape(len(x), -1)
        own = w.T @ own
        g = (x.T @ z).transpose(2, 0, 1).reshape(len(betas), -1) - own
        loss = np.sum(w * (top + np.log(total)), axis=0) - np.sum(own * betas, axis=1)
    return np.hstack([g, loss[:, None]])


def bootstrap_logistic(rows: DataFrame, features: str, label: str, start: np.ndarray, replicates: int,
                       n_classes: int = 0, tol: float = 1e-8) -> dict[int, np.ndarray]:
    """Refits one model on each of ``replicates`` ordinary bootstrap resamples of all rows.

    ``rows`` has columns ``features`` (array<double>), ``label`` and row_seed (see
    ``poisson_weights``). ``n_classes`` 0 means a binary model; otherwise a multinomial one
    over labels 0..n_classes-1. Every fit starts at ``start``, the coefficients of the
    fit to the rows themselves (intercept first). Returns the coefficients per replicate.

    Resamples of many rows curve almost like the rows themselves, so steps first use the
    Hessian of all rows at ``start``, and a pass sums only gradients. As soon as that gains
    too slowly for some replicate, as with few rows, each gets its own Hessian.

    Steps are halved while they would raise the penalised loss. A replicate is done
    after the step that promises to lower its loss by less than ``tol``; the size of a step says
    less, since a multinomial model's intercepts can move together at almost no cost. The
    loss is convex, so this ends; a replicate whose step shrinks to nothing first is an
    error that names it."""
    data = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), "row_seed").persist()
    start = np.asarray(start, dtype=float).reshape(-1)
    size = len(start)
    params = dict.fromkeys(range(replicates), start)
    penalty = np.ones(size)
    penalty[::size // max(n_classes, 1)] = 1e-9
    shared = newton.sums(data.withColumn("w", F.lit(1.0)), start, n_classes)[size:-2].reshape(size, size) + np.diag(penalty)
    own_hessians = False
    accepted: dict[int, tuple] = {}  # replicate: (coefficients, loss, step, share of the step tried, promised gain)
    going = set(params)
    while going:
        tried = np.stack([params[r] for r in sorted(going)])

        def sums_of(batch, numbers, weights, tried=tried, own_hessians=own_hessians):
            x, y = newton.design(batch["x"]), batch["y"].to_numpy()
            if own_hessians:
                return np.stack([newton.newton_sums(x, y, w, beta, n_classes) for w, beta in zip(weights.T, tried, strict=True)])
            return _gradients(x, y, weights, tried, n_classes)

        summed = replicate_sums(data, sorted(going), sums_of)
        going &= set(summed)
        slow = False
        for r, vec in summed.items():
            loss = float(vec[-1] + 0.5 * np.sum(penalty * params[r] ** 2))
            if r in accepted and loss > accepted[r][1] + 1e-10 * abs(accepted[r][1]):
                start_at, before, step, share, promised = accepted[r]
                if share < 1e-9:
                    raise RuntimeError(f"the fit of replicate {r} did not converge")
                accepted[r] = (start_at, before, step, share / 2, promised)
                params[r] = start_at - step * share / 2
                slow = True
                continue
            g = vec[:size] + penalty * params[r]
            h = vec[size:size + size * size].reshape(size, size) + np.diag(penalty) if own_hessians else shared
            step = np.linalg.lstsq(h, g, rcond=None)[0]
            gain = g @ step
            slow |= r in accepted and gain > accepted[r][4] / LEAST_FALL
            accepted[r] = (params[r], loss, step, 1.0, gain)
            params[r] = params[r] - step
            # A step with the replicate's own Hessian ends far closer to the minimum than it began.
            if gain < (tol if own_hessians else 1e-4 * tol):
                going.discard(r)
        own_hessians |= slow
    data.unpersist()
    return params
