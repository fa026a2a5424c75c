"""The minimum of both study objectives over the rows of one small segment, with numpy.

`z` holds standardised features, so that the penalty is (reg / 2) * |v|^2 with v
the weights on them; `sign` is 1 or -1. The intercept bears no penalty.
"""

from __future__ import annotations

import numpy as np


def logistic(z: np.ndarray, sign: np.ndarray, reg: float, steps: int = 200) -> np.ndarray:
    """Weights and intercept of the least mean logistic loss plus penalty, by Newton steps that are halved while they lead up."""
    rows = np.c_[z, np.ones(len(z))] * sign[:, None]
    penalty = np.r_[np.full(z.shape[1], reg), 0.0]
    value = lambda x: np.logaddexp(0, -rows @ x).mean() + penalty @ x**2 / 2
    x = np.zeros(rows.shape[1])
    now = value(x)
    for _ in range(steps):
        miss = 1 / (1 + np.exp(np.clip(rows @ x, -500, 500)))
        slope = penalty * x - rows.T @ miss / len(rows)
        curve = np.diag(penalty + 1e-12) + rows.T @ (rows * (miss * (1 - miss))[:, None]) / len(rows)
        step, size = np.linalg.solve(curve, slope), 1.0
        while (then := value(x - size * step)) > now and size > 1e-10:
            size /= 2
        if now - then < 1e-15:
            break
        x, now = x - size * step, then
    return x


def hinge(z: np.ndarray, sign: np.ndarray, reg: float, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and intercept of the least mean hinge loss plus penalty, and a multiplier per row that proves it.

    The loss has kinks, so gradients do not lead to its minimum. Each row's loss becomes a
    variable of its own (`loss` >= 0 and `over` = margin + loss - 1 >= 0), and an interior-point
    method follows the central path to the minimum of this quadratic programme.
    """
    n = len(z)
    rows = np.c_[z, np.ones(n)] * sign[:, None]
    penalty = np.r_[np.full(z.shape[1], reg), 1e-12]
    x, loss, over = np.zeros(rows.shape[1]), np.full(n, 2.0), np.ones(n)
    pull, spare = np.full(n, 0.5 / n), np.full(n, 0.5 / n)  # multipliers of over and loss; they add up to 1 / n
    for _ in range(steps):
        gap = pull @ over + spare @ loss
        if gap < 1e-11:
            break
        aim = 0.1 * gap / (2 * n)
        missed = rows @ x + loss - 1 - over
        weight = over + pull * loss / spare
        free = (aim - pull * over - pull * ((aim - spare * loss) / spare + missed)) / weight
        curve = np.diag(penalty) + rows.T @ (rows * (pull / weight)[:, None])
        dx = np.linalg.solve(curve, rows.T @ (pull + free) - penalty * x)
        dpull = free - pull / weight * (rows @ dx)
        dloss = (aim - spare * loss + loss * dpull) / spare
        dover = rows @ dx + dloss + missed
        size = 1.0
        for held, change in ((pull, dpull), (spare, -dpull), (over, dover), (loss, dloss)):
            down = change < 0
            size = min(size, 0.99 * np.min(held[down] / -change[down], initial=np.inf))
        x, pull, spare = x + size * dx, pull + size * dpull, spare - size * dpull
        over, loss = over + size * dover, loss + size * dloss
    return x, pull
