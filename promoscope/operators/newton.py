"""L2 logistic fits by Newton's method, each step one distributed pass over the rows.

Every task sums gradient, Hessian and loss of its rows with NumPy and Spark adds the
sums. A fit takes about ten passes where a method that sees gradients only takes hundreds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASKS_ADDED = 64  # tasks whose sums are added together first
ROWS_AT_ONCE = 2048
MAX_STEPS = 200
#: A fit ends with the step that promises to lower the summed loss by less than this.
TOL = 1e-7


def design(xs) -> np.ndarray:
    """Feature vectors as a matrix, a column of ones first."""
    x = np.stack(list(xs)).astype(float, copy=False)
    return np.hstack([np.ones((len(x), 1)), x])


def newton_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray, beta: np.ndarray, n_classes: int) -> np.ndarray:
    """Weighted gradient, Hessian, weight and loss of one model over some rows, as one vector."""
    if n_classes == 0:
        eta = x @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        g = x.T @ (w * (p - y))
        h = (x * (w * p * (1 - p))[:, None]).T @ x
        loss = w @ (np.logaddexp(0.0, eta) - y * eta)
    else:
        k, d = n_classes, x.shape[1]
        z = x @ beta.reshape(k, d).T
        z -= z.max(axis=1, keepdims=True)
        e = np.exp(z)
        total = e.sum(axis=1, keepdims=True)
        p, own = e / total, np.eye(k)[y.astype(int)]
        g = (((p - own) * w[:, None]).T @ x).reshape(-1)
        # Row i adds w_i (diag(p_i) - p_i p_i') (x) x_i x_i': the second part is one product.
        px = (p[:, :, None] * x[:, None, :]).reshape(len(x), k * d)
        h = -(px * w[:, None]).T @ px
        for c in range(k):
            h[c * d:(c + 1) * d, c * d:(c + 1) * d] += (x * (w * p[:, c])[:, None]).T @ x
        loss = w @ (np.log(total[:, 0]) - np.sum(z * own, axis=1))
    return np.concatenate([g, h.reshape(-1), [w.sum(), loss]])


def _add_vectors(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[:1].assign(v=[np.sum(np.stack(rows["v"].to_list()), axis=0)])


def added_up(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sum of the vectors ``v`` of every number ``replicate``.

    Groups of tasks are added first, then the groups, so that no task meets a vector of
    every other task."""
    schema = "replicate int, tasks int, v array<double>"
    by_group = parts.select("replicate", F.floor(F.spark_partition_id() / TASKS_ADDED).cast("int").alias("tasks"), "v") \
                    .groupBy("replicate", "tasks").applyInPandas(_add_vectors, schema)
    summed = by_group.groupBy("replicate").applyInPandas(_add_vectors, schema).toPandas()
    return {int(r): np.asarray(v, dtype=float) for r, v in zip(summed["replicate"], summed["v"], strict=True)}


def sums(data: DataFrame, beta: np.ndarray, n_classes: int) -> np.ndarray:
    """``newton_sums`` over all rows of ``data``: features x, label y and weight w."""
    def run(batches):
        total = None
        for batch in batches:
            for i in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[i:i + ROWS_AT_ONCE]
                more = newton_sums(design(part["x"]), part["y"].to_numpy(), part["w"].to_numpy(), beta, n_classes)
                total = more if total is None else total + more
        if total is not None:
            yield pd.DataFrame({"replicate": np.zeros(1, "int32"), "v": [total]})

    return added_up(data.mapInPandas(run, "replicate int, v array<double>"))[0]


def fit(rows: DataFrame, features: str, label: str, reg: float, weight: Column, n_classes: int = 0) -> np.ndarray:
    """Coefficients (intercept first) that minimise mean log loss + reg/2 ||slopes||^2; for
    ``n_classes`` labels 0..n_classes-1 those of each class in turn.

    A step that would raise the loss is halved. The loss is convex, so this ends."""
    data = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"),
                       weight.cast("double").alias("w")).persist()
    try:
        seen = data.agg(F.sum("w").alias("n"), F.min("y").alias("low"), F.max("y").alias("high"),
                        F.max(F.size("x")).alias("d")).first()
        if not seen["n"]:
            raise ValueError("there are no rows to fit a model to")
        width, classes = seen["d"] + 1, max(n_classes, 1)
        beta = np.zeros(width * classes)
        if n_classes and seen["high"] < n_classes - 1:
            raise ValueError("some treatment classes never occur in the training rows")
        if not n_classes and seen["low"] == seen["high"]:
            beta[0] = np.inf if seen["high"] else -np.inf
            return beta
        penalty = np.full(len(beta), reg * seen["n"])
        penalty[::width] = 0.0
        best, before, step = beta, np.inf, None
        for _ in range(MAX_STEPS):
            found = sums(data, beta, n_classes)
            loss = found[-1] + 0.5 * penalty @ beta ** 2
            if not loss <= before + 1e-10 * abs(before):
                step = step / 2
                beta = best - step
                continue
            gradient = found[:len(beta)] + penalty * beta
            hessian = found[len(beta):-2].reshape(len(beta), -1) + np.diag(penalty)
            best, before, step = beta, loss, np.linalg.lstsq(hessian, gradient, rcond=1e-12)[0]
            beta = best - step
            if gradient @ step < TOL:
                return beta
        raise RuntimeError(f"logistic regression did not converge in {MAX_STEPS} steps")
    finally:
        data.unpersist()
