"""Small NumPy kernels that fit monthly series; Spark runs them on batches of keys.

* ``fit_ses``: simple exponential smoothing, level weight and start level
  chosen to minimise the one-step squared error. For a fixed weight the
  error is quadratic in the start level, so that is solved in closed form;
  the weight is found by a grid search refined with golden-section search.
* ``auto_sarimas``: seasonal ARIMA (period 12) chosen by AIC with a stepwise
  search over p, q <= 2 and P, Q <= 1 (Hyndman and Khandakar, 2008). The
  order of differencing comes from a KPSS test (Kwiatkowski et al., 1992),
  seasonal differencing from a seasonal unit-root test (Osborn et al., 1988).
  Coefficients are fitted by conditional least squares.
"""

from __future__ import annotations

import copy
import itertools
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np

SEASON = 12


class FitError(RuntimeError):
    """The model could not be fitted to this series."""


# ---- simple exponential smoothing ------------------------------------------

def _ses_terms(y: np.ndarray, alphas: np.ndarray):
    """For each weight a: one-step errors are c_t - b_t * l0; return (c, b) of shape (len(a), T)."""
    t_len = len(y)
    k = len(alphas)
    b = np.empty((k, t_len))
    c = np.empty((k, t_len))
    part = np.zeros(k)          # level without the start-level contribution, before step t
    decay = np.ones(k)          # (1 - a)^(t-1): weight of l0 in the level before step t
    for t in range(t_len):
        b[:, t] = decay
        c[:, t] = y[t] - part
        part = alphas * y[t] + (1 - alphas) * part
        decay = decay * (1 - alphas)
    return c, b


def _ses_sse(y: np.ndarray, alphas: np.ndarray):
    c, b = _ses_terms(y, alphas)
    bb = (b * b).sum(axis=1)
    l0 = np.where(bb > 0, (b * c).sum(axis=1) / np.where(bb > 0, bb, 1), 0.0)
    err = c - b * l0[:, None]
    return (err * err).sum(axis=1), l0


def _ses_level(y: np.ndarray, a: float, l0: float) -> float:
    level = l0
    for v in y:
        level = a * v + (1 - a) * level
    return level


def fit_ses(values) -> tuple[float, float, float]:
    """Fit simple exponential smoothing; return (weight, start level, final level).

    The weight is searched on a 201-point grid over [0, 1], then on finer grids
    around the best point (each round shrinks the interval 20-fold), all
    vectorised over the candidate weights.
    """
    y = np.asarray(values, dtype=float)
    if len(y) < 2 or not np.all(np.isfinite(y)):
        raise FitError("exponential smoothing needs at least two finite values")
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    grid = np.linspace(0.0, 1.0, 201)
    step = grid[1] - grid[0]
    best_sse, best_a, best_l0 = math.inf, 0.0, 0.0
    for _ in range(5):
        sse, l0s = _ses_sse(ys, grid)
        i = int(np.argmin(sse))
        if sse[i] < best_sse:
            best_sse, best_a, best_l0 = float(sse[i]), float(grid[i]), float(l0s[i])
        lo, hi = max(best_a - step, 0.0), min(best_a + step, 1.0)
        grid = np.linspace(lo, hi, 41)
        step = grid[1] - grid[0]
    return best_a, best_l0 * scale, _ses_level(ys, best_a, best_l0) * scale


# ---- seasonal ARIMA ----------------------------------------------------------

def kpss_stat(x: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run variance."""
    n = len(x)
    e = x - x.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lrv = (e @ e) / n
    for k in range(1, lags + 1):
        w = 1 - k / (lags + 1)
        lrv += 2 * w * (e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float((s @ s) / (n * n * lrv))


KPSS_CRITICAL_5PCT = 0.463


def choose_d(x: np.ndarray, max_d: int = 2) -> int:
    d = 0
    while d < max_d and len(x) > 8 and np.std(x) > 0 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


#: 5% critical value of the seasonal unit-root test for monthly series, found by simulation.
SEASONAL_CRITICAL_5PCT = -1.80


def seasonal_root_stat(x: np.ndarray, m: int = SEASON) -> float:
    """t-statistic of the seasonal unit-root regression (Osborn et al., 1988).

    The twice differenced series is regressed on its seasonal and its regular
    difference of the past. Near zero, last year's pattern persists; far below
    zero, the series returns to its mean and needs no seasonal differencing.
    """
    yearly, monthly = x[m:] - x[:-m], np.diff(x)
    both = np.diff(yearly)
    if both @ both <= 1e-12 * (monthly @ monthly):
        return 0.0  # each year repeats the one before
    lags = min(3, len(both) // 12)
    target, n = both[lags:], len(both) - lags
    past = [yearly[lags:-1], monthly[lags:lags + n], *(both[lags - i:len(both) - i] for i in range(1, lags + 1))]
    xs = np.column_stack(past)
    coefs, _, rank, _ = np.linalg.lstsq(xs, target, rcond=None)
    if rank < xs.shape[1] or n <= rank:
        return 0.0
    error = target - xs @ coefs
    spread = math.sqrt((error @ error) / (n - rank) * np.linalg.inv(xs.T @ xs)[1, 1])
    return float(coefs[1] / spread) if spread > 0 else 0.0


def difference(x: np.ndarray, d: int, big_d: int, m: int = SEASON) -> np.ndarray:
    for _ in range(big_d):
        x = x[m:] - x[:-m]
    for _ in range(d):
        x = np.diff(x)
    return x


def _undo(x: np.ndarray, coefs: list, step: int = 1) -> np.ndarray:
    """y with y_t = x_t - c1 y_(t-step) - c2 y_(t-2step), from nothing before the first month; months lie on the first axis."""
    y = np.array(x, dtype=float)
    for t in range(step, len(y) if coefs else 0, step):
        now = y[t:t + step]
        for i, c in enumerate(coefs[:t // step], 1):
            now -= c * y[t - i * step:t - i * step + len(now)]
    return y


def _shift(x: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([np.zeros_like(x[:by]), x[:-by]])


def _dies_down(coefs: list, limit: float = 0.99):
    """Whether x_t = c1 x_(t-1) + c2 x_(t-2) goes to zero from any start."""
    a, b = (*coefs, 0.0, 0.0)[:2]
    return (np.abs(b) < limit) & (np.abs(a) < limit * (1 - b))


def _solve(squares: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Solution of each system of equations; zero where there is no single one."""
    try:
        return np.linalg.solve(squares, sides[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.zeros_like(sides) if sides.ndim == 1 else np.stack([_solve(a, b) for a, b in zip(squares, sides)])


#: Steps of a fit while models are compared, and further ones for the model chosen.
SEARCH_STEPS, FINAL_STEPS = 2, 50


class SeasonalArma:
    """(1 - ar B)(1 - seasonal_ar B^m)(w - mean) = (1 + ma B)(1 + seasonal_ma B^m) e, fitted to ``w``.

    The sum of squared errors, given the first months and no errors before
    them (Box and Jenkins, 1970), is minimised by damped Gauss-Newton steps
    that keep the model stationary and invertible.

    ``w`` is one series, or one series a column; each column has its own
    parameters. ``lengths`` tells how many months of each column count.
    """

    def __init__(self, w: np.ndarray, order: tuple[int, int, int, int], m: int, with_mean: bool, lengths=None):
        self.w, self.order, self.m, self.with_mean = w, order, m, with_mean
        self.lengths = np.full(w.shape[1:], len(w)) if lengths is None else lengths
        self.size = sum(order) + with_mean
        if np.min(self.lengths) < self.months_needed(order, m, with_mean):
            raise FitError("not enough observations for the model")
        self.counts = np.arange(len(w)).reshape(-1, *[1] * (w.ndim - 1)) < self.lengths
        self.params, self.damping = np.zeros((*w.shape[1:], self.size)), np.full(w.shape[1:], 1e-3)
        if with_mean:
            self.params[..., -1] = np.where(self.counts, w, 0.0).sum(axis=0) / self.lengths
        self.errors = self._errors(self.params)[0]
        self.minimise(SEARCH_STEPS)

    @staticmethod
    def months_needed(order: tuple[int, int, int, int], m: int, with_mean: bool) -> int:
        return order[0] + m * order[2] + sum(order) + with_mean + 3

    def _split(self, params: np.ndarray):
        each = [params[..., i] for i in range(self.size)]
        p, q, big_p, big_q = np.cumsum(self.order).tolist()
        return each[:p], each[p:q], each[q:big_p], each[big_p:big_q], each[-1] if self.with_mean else 0.0

    def _errors(self, params: np.ndarray):
        """Errors of the model and their sum of squares."""
        ar, ma, seasonal_ar, seasonal_ma, mean = self._split(params)
        x = self._without_past(self._without_past(self.w - mean, seasonal_ar, self.m), ar)
        errors = _undo(_undo(x, ma), seasonal_ma, self.m) * self.counts[-len(x):]
        return errors, (errors * errors).sum(axis=0)

    @staticmethod
    def _without_past(x: np.ndarray, coefs: list, step: int = 1) -> np.ndarray:
        first = step * len(coefs)
        return x[first:] - sum(c * x[first - step * i:len(x) - step * i] for i, c in enumerate(coefs, 1))

    def _slopes(self) -> np.ndarray:
        """Derivative of each error by each parameter, the parameters on the last axis."""
        ar, ma, seasonal_ar, seasonal_ma, mean = self._split(self.params)
        x, m, errors = self.w - mean, self.m, self.errors
        by_year = self._without_past(x, seasonal_ar, m)
        inputs = [by_year[len(ar) - i:len(by_year) - i] for i in range(1, len(ar) + 1)]
        inputs += [self._without_past(x[:-m], ar) for _ in seasonal_ar]
        if self.with_mean:
            inputs.append(np.ones_like(errors) * (1 - sum(ar)) * (1 - sum(seasonal_ar)))
        filtered = _undo(np.stack([*inputs, errors], axis=-1), [c[..., None] for c in ma])
        both = _undo(filtered[..., :-1], [c[..., None] for c in seasonal_ma], m)
        columns = [both[..., i] for i in range(len(ar))]
        columns += [_shift(filtered[..., -1], i) for i in range(1, len(ma) + 1)]
        columns += [both[..., len(ar)] for _ in seasonal_ar]
        columns += [_shift(_undo(errors, seasonal_ma, m), m) for _ in seasonal_ma]
        if self.with_mean:
            columns.append(both[..., -1])
        return -np.stack(columns, axis=-1) * self.counts[-len(errors):, ..., None]

    def minimise(self, steps: int) -> None:
        """Take up to ``steps`` steps towards the least sum of squares of each series."""
        best, slopes = (self.errors * self.errors).sum(axis=0), None
        active = np.ones(best.shape, dtype=bool)
        for step in range(steps if self.size else 0):
            if active.ndim and 2 * active.sum() <= len(active):
                self._minimise_part(np.flatnonzero(active), steps - step)
                return
            if slopes is None:
                slopes = np.moveaxis(self._slopes(), 0, -1)
                square = slopes @ np.swapaxes(slopes, -1, -2)
                slope = (slopes @ np.moveaxis(self.errors, 0, -1)[..., None])[..., 0]
                diagonal = np.einsum("...ii->...i", square)
            damped = square + np.eye(self.size) * (self.damping[..., None] * diagonal + 1e-12)[..., None]
            tried = self.params - _solve(damped, slope)
            ar, ma, seasonal_ar, seasonal_ma, _ = self._split(tried)
            stable = (_dies_down(ar) & _dies_down([-c for c in ma]) & _dies_down(seasonal_ar)
                      & _dies_down([-c for c in seasonal_ma]))
            errors, total = self._errors(np.where(stable[..., None], tried, self.params))
            better = active & stable & (total < best)
            done = np.where(better, best - total <= 1e-6 * total, self.damping > 1e4)
            self.damping = np.where(better, self.damping / 10, np.where(active & ~done, self.damping * 10, self.damping))
            if better.any():
                slopes = None
                self.params = np.where(better[..., None], tried, self.params)
                self.errors, best = np.where(better, errors, self.errors), np.where(better, total, best)
            active = active & ~done
            if not active.any():
                return

    def _minimise_part(self, columns: np.ndarray, steps: int) -> None:
        """Go on with some of the series only."""
        part = copy.copy(self)
        part.w, part.counts, part.errors = self.w[:, columns], self.counts[:, columns], self.errors[:, columns]
        part.lengths, part.params, part.damping = self.lengths[columns], self.params[columns], self.damping[columns]
        if len(columns):
            part.minimise(steps)
            self.errors[:, columns], self.params[columns], self.damping[columns] = part.errors, part.params, part.damping

    def aicc(self, first: int) -> np.ndarray:
        """Corrected AIC over the months from ``first`` on, which must be the same for all models compared."""
        errors, k, months = self.errors[first - len(self.w):], self.size + 1, self.lengths - first
        spare = np.maximum(months - k - 1, 1)
        spread = np.maximum((errors * errors).sum(axis=0) / np.maximum(months, 1), 1e-300)
        return np.where(months > k + 1, months * np.log(spread) + 2 * k + 2 * k * (k + 1) / spare, math.inf)

    def forecast(self, horizon: int) -> np.ndarray:
        """The ``horizon`` months after the last one of each series."""
        ar, ma, seasonal_ar, seasonal_ma, mean = self._split(self.params)
        lags = self.m + 2
        before = np.zeros((lags, *self.w.shape[1:]))
        last = self.lengths + np.arange(lags).reshape(-1, *[1] * (self.w.ndim - 1))

        def recent(values):
            """The latest values of each series, then room for those to come."""
            padded = np.concatenate([before, np.zeros_like(self.w[len(values):]), values])
            return np.concatenate([np.take_along_axis(padded, last, axis=0), np.zeros((horizon, *self.w.shape[1:]))])

        x, e = recent(self.w - mean), recent(self.errors)
        terms = [(x, i, c) for i, c in self._lags(ar, seasonal_ar, -1)] + [(e, i, c) for i, c in self._lags(ma, seasonal_ma, 1)]
        for t in range(lags, lags + horizon):
            x[t] = sum(c * values[t - i] for values, i, c in terms)
        return x[lags:] + mean

    def _lags(self, monthly: list, yearly: list, sign: int) -> list:
        """Lags and coefficients of the product of a monthly and a yearly polynomial."""
        single = [*enumerate(monthly, 1), *((self.m * i, c) for i, c in enumerate(yearly, 1))]
        return single + [(i + self.m * j, sign * c * big) for i, c in enumerate(monthly, 1) for j, big in enumerate(yearly, 1)]


def _undifference(x: np.ndarray, fc: np.ndarray, d: int, big_d: int, m: int = SEASON) -> np.ndarray:
    """Invert regular then seasonal differencing of a forecast, given the history ``x``."""
    levels = [x]
    for _ in range(big_d):
        levels.append(levels[-1][m:] - levels[-1][:-m])
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    out = fc
    for k in range(d + big_d, 0, -1):
        base = levels[k - 1]
        seasonal = k <= big_d
        lag = m if seasonal else 1
        ext = list(base)
        for v in out:
            ext.append(v + ext[-lag])
        out = np.array(ext[len(base):])
    return out


#: Largest p, q, P and Q; the orders in reach, numbered; and the changes that one step of the search tries.
LARGEST = (2, 2, 1, 1)
ORDERS = list(itertools.product(*(range(n + 1) for n in LARGEST)))
CHANGES = [(1, 0, 0, 0), (-1, 0, 0, 0), (0, 1, 0, 0), (0, -1, 0, 0), (0, 0, 1, 0), (0, 0, -1, 0), (0, 0, 0, 1), (0, 0, 0, -1),
           (1, 1, 0, 0), (-1, -1, 0, 0)]
NUMBERS = {order: i for i, order in enumerate(ORDERS)}
NEIGHBOURS = np.array([[NUMBERS.get(tuple(np.add(order, change).tolist()), -1) for order in ORDERS] for change in CHANGES])
#: Series fitted together at most, which bounds the memory of a fit; the more, the less time each takes.
TOGETHER = 4096


@dataclass
class _Differenced:
    """A scaled series, its differences and how they were made."""

    place: int
    scale: float
    x: np.ndarray
    w: np.ndarray
    d: int
    big_d: int


def _differenced(place: int, values, m: int) -> _Differenced | None:
    """The series made stationary; None if it is too short, constant or not finite."""
    y = np.asarray(values, dtype=float)
    if len(y) < m or not np.all(np.isfinite(y)):
        return None
    scale = float(np.max(np.abs(y))) or 1.0
    x = y / scale
    big_d = int(len(x) >= 3 * m and seasonal_root_stat(x, m) > SEASONAL_CRITICAL_5PCT)
    d = choose_d(difference(x, 0, big_d, m), 2 - big_d if big_d else 2)
    w = difference(x, d, big_d, m)
    if len(w) < 6 or np.std(w) == 0 and d + big_d == 0:
        return None
    return _Differenced(place, scale, x, w, d, big_d)


class _OrderSearch:
    """Stepwise search for the order of each of many series, those that want the same model fitted together."""

    def __init__(self, group: list[_Differenced], m: int, with_mean: bool, seasonal: bool):
        self.m, self.with_mean = m, with_mean
        self.lengths = np.array([len(s.w) for s in group])
        self.w = np.zeros((self.lengths.max(), len(group)))
        for i, s in enumerate(group):
            self.w[:len(s.w), i] = s.w
        self.largest = LARGEST if seasonal else (*LARGEST[:2], 0, 0)
        # the largest model has no errors for its first months; leaving them out of
        # every score compares all models on the same months
        self.first = self.largest[0] + m * self.largest[2]
        self.scores = np.full((len(group), len(ORDERS)), math.nan)
        self.scores[:, [i for i, order in enumerate(ORDERS) if np.any(np.greater(order, self.largest))]] = math.inf

    def fit(self, number: int, columns: np.ndarray) -> SeasonalArma:
        lengths = self.lengths[columns]
        return SeasonalArma(self.w[:lengths.max(), columns], ORDERS[number], self.m, self.with_mean, lengths)

    def _score(self, number: int, wanted: np.ndarray) -> None:
        wanted = wanted & np.isnan(self.scores[:, number])
        self.scores[wanted, number] = math.inf
        columns = np.flatnonzero(wanted & (self.lengths >= SeasonalArma.months_needed(ORDERS[number], self.m, self.with_mean)))
        if len(columns):
            self.scores[columns, number] = self.fit(number, columns).aicc(self.first)

    def run(self) -> np.ndarray:
        """Corrected AIC of every order tried, by series and order; infinite for the others."""
        everyone = np.arange(len(self.lengths))
        starts = [NUMBERS[tuple(np.minimum(order, self.largest).tolist())]
                  for order in [(2, 2, 1, 1), (0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1)]]
        for number in starts:
            self._score(number, everyone >= 0)
        best = np.array(starts)[np.argmin(self.scores[:, starts], axis=1)]
        moved = everyone >= 0
        while moved.any():
            around, before = NEIGHBOURS[:, best], best
            for number in range(len(ORDERS)):
                self._score(number, moved & (around == number).any(axis=0))
            for number in around:
                better = moved & (number >= 0) & (self.scores[everyone, number] < self.scores[everyone, best] - 1e-9)
                best = np.where(better, number, best)
            moved = best != before
        return np.where(np.isnan(self.scores), math.inf, self.scores)


def auto_sarimas(series: list, horizon: int = 24, m: int = SEASON) -> list[tuple[np.ndarray, tuple] | None]:
    """Choose and fit a seasonal ARIMA for each series by AIC: (forecast clipped at 0, (p, d, q, P, D, Q)), or None.

    Series are fitted together, which takes a fraction of the time of one after another.
    """
    found: list = [None] * len(series)
    groups = defaultdict(list)
    for place, values in enumerate(series):
        s = _differenced(place, values, m)
        if s is not None:
            groups[s.d + s.big_d <= 1, len(s.w) > 2 * m].append(s)
    for (with_mean, seasonal), members in groups.items():
        for start in range(0, len(members), TOGETHER):
            group = members[start:start + TOGETHER]
            search = _OrderSearch(group, m, with_mean, seasonal)
            scores = search.run()
            while np.isfinite(scores).any():
                best = np.where(np.isfinite(scores).any(axis=1), np.argmin(scores, axis=1), -1)
                for number in set(best[best >= 0].tolist()):
                    columns = np.flatnonzero(best == number)
                    model = search.fit(number, columns)
                    model.minimise(FINAL_STEPS)
                    for column, ahead in zip(columns, model.forecast(horizon).T):
                        s, (p, q, a, b) = group[column], ORDERS[number]
                        fc = _undifference(s.x, ahead, s.d, s.big_d, m) * s.scale
                        scores[column, number] = math.inf
                        if np.all(np.isfinite(fc)):
                            found[s.place] = np.clip(fc, 0.0, None), (p, s.d, q, a, s.big_d, b)
                            scores[column] = math.inf
    return found


def auto_sarima(values, horizon: int = 24, m: int = SEASON) -> tuple[np.ndarray, tuple]:
    """``auto_sarimas`` of a single series."""
    found = auto_sarimas([values], horizon, m)[0]
    if found is None:
        raise FitError("seasonal ARIMA needs a full season of finite values that aren't constant")
    return found
