"""Additive Holt-Winters smoothing of one short series, fitted by least squares."""

import numpy as np

# Each grid search pass tries this many values per smoothing parameter, then narrows the grid around the best.
GRID_POINTS = 5
GRID_PASSES = 6


def holt_winters(values: np.ndarray, period: int, horizon: int) -> np.ndarray:
    """Return one-step-ahead fitted values followed by `horizon` forecasts. A period of 1 disables seasonality.

    The level, trend and seasonal smoothing parameters are chosen by grid search. For fixed parameters the
    predictions are linear in the initial state, so the optimal initial state has a closed-form solution.
    """
    offset, scale = values[0], np.ptp(values) or 1.0
    observed = (values - offset) / scale
    best_params = np.array([0.5, 0.5, 0.5 if period > 1 else 0.0])
    radius = best_params.copy()
    for _ in range(GRID_PASSES):
        axes = np.linspace(
            (best_params - radius).clip(0, 1),
            (best_params + radius).clip(0, 1),
            GRID_POINTS,
        ).T
        param_grid = np.unique(
            np.stack(np.meshgrid(*axes), axis=-1).reshape(-1, 3), axis=0
        )
        with np.errstate(all="ignore"):
            predictions = _fit_and_predict(observed, param_grid, period, horizon)
            best_index = np.nanargmin(
                np.square(predictions[:, : len(values)] - observed).sum(axis=1)
            )
        best_params = param_grid[best_index]
        radius = radius / 2
    return predictions[best_index] * scale + offset


def _fit_and_predict(
    observed: np.ndarray, param_grid: np.ndarray, period: int, horizon: int
) -> np.ndarray:
    """Return one row of predictions per row of `param_grid`.

    Level, trend and seasonal components are vectors: a constant, then one coefficient per unknown of the initial
    state. The first seasonal component starts at 0, since it is not identifiable separately from the level.
    """
    alpha, beta, gamma = param_grid.T[:, :, None]
    constant, level, trend, *seasonals = np.eye(period + 2)[:, None, :].repeat(
        len(param_grid), axis=1
    )
    seasonals.insert(0, np.zeros_like(level))
    predictions = []
    for t in range(len(observed) + horizon):
        predictions.append(level + trend + seasonals[t % period])
        error = observed[t] * constant - predictions[-1] if t < len(observed) else 0
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        seasonals[t % period] += (1 - alpha) * gamma * error

    intercepts, coefficients = np.split(np.stack(predictions, axis=1), [1], axis=2)
    design = coefficients[:, : len(observed)]
    target = observed[:, None] - intercepts[:, : len(observed)]
    initial_state = np.linalg.pinv(design.mT @ design, hermitian=True) @ (
        design.mT @ target
    )
    return (intercepts + coefficients @ initial_state)[:, :, 0]
