"""Saved boosted-tree ensembles as compact arrays, evaluated on Arrow batches.

The node table of one model is small and bounded by its size (trees × nodes per
tree), so it is packed once on the driver and shipped to executors. Executors
walk all trees of a batch at once with NumPy, and compute exact path-dependent
Shapley values of the margin.

Shapley values: for a leaf reached through splits on features F_1..F_m, the
value function restricted to that leaf is a product game
``v(S) = leaf × prod_{j in S} a_j(x) × prod_{j not in S} b_j``, where a_j is 1
if the row follows every split on feature j along the path (0 otherwise) and
b_j is the product of the cover shares of those splits (Lundberg, Erion and
Lee, 2018, path-dependent tree SHAP). The Shapley value of feature i in such a
game is an integral of its multilinear extension,
``leaf × (a_i - b_i) × ∫ prod_{j != i} (a_j t + b_j (1 - t)) dt`` over 0..1.
The integrand is a polynomial of degree m - 1, so Gauss-Legendre quadrature
with m / 2 points, rounded up, gives it exactly. The cost grows with the square of the depth.

These values depend on a row only through its answers to the conditions on the path. Neighbouring leaves ask few different
conditions, so their values are listed once for every pattern of answers, and a row looks them up. Only leaves that ask
more conditions than a list can hold are computed for each row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MAX_NODES = 2_000_000
#: Rows whose attributions are computed together, and the most (path, feature) pairs taken at a time.
SHAP_ROWS, SHAP_SLOTS = 256, 1024
#: Conditions whose answers make a pattern, and the most leaves whose attributions are listed by pattern (about 10 kB each).
PATTERN_BITS, LISTED_LEAVES = 8, 20_000
#: Rows that walk all trees together.
MARGIN_ROWS = 256


@dataclass
class Paths:
    """Paths to leaves that split on equally many features; arrays are features of a path × paths.

    A row follows a path on a feature if its value is at least ``low`` and under ``high`` (NaN: no limit),
    or if it is missing and ``missing`` is set.
    """

    leaf: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    missing: np.ndarray
    share: np.ndarray

    def add_shap(self, x: np.ndarray, out: np.ndarray) -> None:
        """Add the Shapley values of these paths to ``out``, for rows ``x``; both are features × rows."""
        v = x[self.feature]
        with np.errstate(invalid="ignore"):
            followed = v >= self.low[..., None]
            followed &= ~(v >= self.high[..., None])
        if np.isnan(x).any():
            followed |= np.isnan(v) & self.missing[..., None]
        gains = _path_gains(self.leaf, self.share, followed).reshape(-1, v.shape[2])
        order = np.argsort(self.feature, axis=None, kind="stable")
        features, starts = np.unique(self.feature.ravel()[order], return_index=True)
        out[features] += np.add.reduceat(gains[order], starts, axis=0)


def _path_gains(leaf: np.ndarray, share: np.ndarray, followed: np.ndarray) -> np.ndarray:
    """Shapley values by (feature of a path, path, row), where ``followed`` tells which features lead the row along the path."""
    m, _, n = followed.shape
    points, weights = np.polynomial.legendre.leggauss((m + 1) // 2)
    points, weights = (points + 1) / 2, weights / 2
    # A followed feature adds (1 - share) / (t + share (1 - t)) times the product over all features, any other
    # feature -1 / (1 - t) times it, whatever its share.
    products = np.empty((len(leaf), len(points), n))
    for k, (t, weight) in enumerate(zip(points, weights)):
        out_of = share * (1 - t)
        product = np.repeat((weight * leaf)[:, None], n, axis=1)
        for follows, factor in zip(followed, out_of[..., None]):
            product *= follows * t + factor
        products[:, k] = product
    factors = (1 - share[..., None]) / (points + share[..., None] * (1 - points))
    gains = np.matmul(factors.transpose(1, 0, 2), products).transpose(1, 0, 2)
    return np.where(followed, gains, np.matmul(-1 / (1 - points), products))


@dataclass
class Patterns:
    """Shapley values of groups of leaves, listed for every pattern of answers to the conditions that a group asks.

    A condition is met by values under its threshold, and by missing ones if ``missing`` is set. ``asked`` has the conditions
    of each group, one row for each bit of a pattern. ``lists`` has, for each feature, the groups that split on it and
    their values (groups × patterns).
    """

    feature: np.ndarray
    threshold: np.ndarray
    missing: np.ndarray
    asked: np.ndarray
    lists: list[tuple[int, np.ndarray, np.ndarray]]

    def add_shap(self, x: np.ndarray, out: np.ndarray) -> None:
        """Add the Shapley values of these leaves to ``out``, for rows ``x``; both are features × rows."""
        v = x[self.feature]
        met = v < self.threshold[:, None]
        if np.isnan(x).any():
            met |= np.isnan(v) & self.missing[:, None]
        pattern = np.zeros((self.asked.shape[1], x.shape[1]), dtype=np.uint8)
        for bit, conditions in enumerate(self.asked):
            pattern |= met[conditions].view(np.uint8) << np.uint8(bit)
        for feature, groups, values in self.lists:
            first = np.arange(len(groups))[:, None] << PATTERN_BITS
            out[feature] += values.take(first + pattern[groups]).sum(axis=0)


class TreeEnsemble:
    """Trees of one model, packed for vectorised walking and attribution."""

    def __init__(self, nodes: list[dict], features: list[str], base_margin: float = 0.0):
        if len(nodes) > MAX_NODES:
            raise ValueError(f"model has {len(nodes)} nodes; more than {MAX_NODES}")
        self.features = list(features)
        extra = sorted({n["feature"] for n in nodes if n.get("feature") and n["feature"] not in self.features})
        self.all_features = self.features + extra
        self.base_margin = float(base_margin or 0.0)
        index = {f: i for i, f in enumerate(self.all_features)}
        by_tree: dict[int, dict[int, dict]] = {}
        for n in nodes:
            by_tree.setdefault(int(n["tree_id"]), {})[int(n["node_id"])] = n
        self.tree_ids = sorted(by_tree)
        offsets, total = [], 0
        for t in self.tree_ids:
            offsets.append(total)
            total += max(by_tree[t]) + 1
        # The last entry stands for a node that isn't there: a walk that comes to it ends and adds nothing.
        size, nowhere = total + 1, total
        self.feat = np.full(size, -1, dtype=np.int64)
        self.thr = np.zeros(size)
        self.yes = np.zeros(size, dtype=np.int64)
        self.no = np.zeros(size, dtype=np.int64)
        self.miss = np.zeros(size, dtype=np.int64)
        self.leaf = np.zeros(size)
        self.cover = np.zeros(size)
        self.roots = np.array(offsets, dtype=np.int64)
        for off, t in zip(offsets, self.tree_ids):
            for nid, n in by_tree[t].items():
                g = off + nid
                self.cover[g] = float(n.get("cover") or 0.0)
                if n.get("feature") is not None:
                    # No value is below a missing threshold.
                    self.feat[g] = index[n["feature"]]
                    self.thr[g] = np.nan if n.get("threshold") is None else float(n["threshold"])
                    self.yes[g], self.no[g], self.miss[g] = (
                        off + int(c) if c is not None and int(c) in by_tree[t] else nowhere
                        for c in (n.get("yes_node"), n.get("no_node"), n.get("missing_node"))
                    )
                else:
                    lv = n.get("leaf_value")
                    self.leaf[g] = 0.0 if lv is None or np.isnan(lv) else float(lv)
        self._build_steps()

    def state(self, attributions: bool = False) -> dict:
        """Plain arrays and lists describing the model (picklable without this class), with what ``attributions`` need or without."""
        plain = {name: value for name, value in self.__dict__.items() if name != "explained"}
        if attributions:
            expected, leaves = self.explained
            plain["explained"] = expected, [(isinstance(own, Patterns), vars(own)) for own in leaves]
        return plain

    @classmethod
    def from_state(cls, state: dict) -> "TreeEnsemble":
        obj = cls.__new__(cls)
        obj.__dict__.update(state)
        if "explained" in state:
            expected, leaves = state["explained"]
            obj.explained = expected, [(Patterns if listed else Paths)(**own) for listed, own in leaves]
        return obj

    # ---- scoring ---------------------------------------------------------------------------

    def _build_steps(self) -> None:
        """The different conditions of all splits, and where each of their outcomes leads; a leaf leads to itself."""
        inner = np.flatnonzero(self.feat >= 0)
        conditions, which = np.unique(np.array([self.feat[inner], self.thr[inner]]), axis=1, return_inverse=True)
        self.asked_feature, self.asked_threshold = conditions[0].astype(np.int64), conditions[1]
        self.condition = np.zeros(len(self.feat), dtype=np.int64)
        self.condition[inner] = which.ravel()
        self.steps = np.repeat(np.arange(len(self.feat)), 3)
        for outcome, child in enumerate((self.yes, self.no, self.miss)):
            self.steps[3 * inner + outcome] = child[inner]
        self.max_depth, at = 0, self.roots
        while len(at := at[self.feat[at] >= 0]):
            self.max_depth += 1
            at = np.unique([self.yes[at], self.no[at], self.miss[at]])

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Margins of rows ``x`` (n × features, NaN for missing): base + sum of reached leaves."""
        columns, reached = np.ascontiguousarray(x.T, dtype=float), np.empty(len(x))
        for start in range(0, len(x), MARGIN_ROWS):
            rows = slice(start, start + MARGIN_ROWS)
            reached[rows] = self._reached(columns[:, rows])
        return self.base_margin + reached

    def _reached(self, columns: np.ndarray) -> np.ndarray:
        """Sum of the leaves that each row reaches. A condition is answered once for all trees that ask it."""
        n = columns.shape[1]
        asked = columns[self.asked_feature]
        outcome = (~(asked < self.asked_threshold[:, None])).astype(np.uint8)
        outcome[np.isnan(asked)] = 2
        outcome, first, row = outcome.ravel(), self.condition * n, np.arange(n)[:, None]
        at = np.broadcast_to(self.roots, (n, len(self.roots)))
        for _ in range(self.max_depth):
            at = self.steps.take(3 * at + outcome.take(first.take(at) + row))
        return self.leaf.take(at).sum(axis=1)

    # ---- attribution -----------------------------------------------------------------------

    @cached_property
    def explained(self) -> tuple[float, list]:
        """The expected margin and the paths to all leaves; only attributions need them, so they are built when first used."""
        paths = []  # (leaf value, [(feature, threshold, whether lower, other and missing values follow, share)])
        for root in self.roots:
            stack = [(int(root), [])]
            while stack:
                g, conds = stack.pop()
                if self.feat[g] < 0:
                    paths.append((self.leaf[g], conds))
                    continue
                parent = self.cover[g]
                yes, no, miss = int(self.yes[g]), int(self.no[g]), int(self.miss[g])
                for child in dict.fromkeys((yes, no, miss)):
                    if child == len(self.feat) - 1:
                        continue
                    # A node that only missing values reach has no share of the others.
                    share = (self.cover[child] / parent if parent > 0 else 0.5) if child in (yes, no) else 0.0
                    follows = (child == yes, child == no, child == miss)
                    stack.append((child, conds + [(int(self.feat[g]), self.thr[g], follows, share)]))
        expected = self.base_margin + float(sum(leaf * np.prod([c[3] for c in conds]) for leaf, conds in paths))
        listed, others = _by_pattern(paths)
        return expected, [*listed, *_grouped(others)]

    @property
    def expected(self) -> float:
        """The margin expected of no row in particular."""
        return self.explained[0]

    def shap_values(self, x: np.ndarray) -> np.ndarray:
        """Exact Shapley values (n × model features) of the margin; base value is ``expected``."""
        columns = np.ascontiguousarray(x.T, dtype=float)
        out = np.zeros((len(self.all_features), len(x)))
        for start in range(0, len(x), SHAP_ROWS):
            rows = slice(start, start + SHAP_ROWS)
            for paths in self.explained[1]:
                paths.add_shap(columns[:, rows], out[:, rows])
        return out[: len(self.features)].T


def _condition(feature: int, threshold: float, follows: tuple[bool, bool, bool]) -> tuple[tuple, bool]:
    """A condition (feature, threshold, whether missing values meet it), and whether rows that follow a split meet it."""
    below, above, missing = follows
    # Nothing is below a missing threshold, nor below minus infinity.
    threshold = -np.inf if below == above or np.isnan(threshold) else threshold
    return (feature, threshold, missing != above), not above


def _by_pattern(paths: list[tuple[float, list[tuple]]]) -> tuple[list[Patterns], list[tuple[float, list[tuple]]]]:
    """Leaves whose attributions are listed by pattern, and the other paths."""
    groups: list[dict] = [{}]  # the bit of each condition
    by_size: dict[int, list] = {}
    others, n = [], 0
    for leaf, conds in paths:
        splits = [(*_condition(f, threshold, follows), share) for f, threshold, follows, share in conds]
        asked = dict.fromkeys(condition for condition, _, _ in splits)
        if len(asked) > PATTERN_BITS or n == LISTED_LEAVES:
            others.append((leaf, conds))
            continue
        if not conds:
            continue
        if len(groups[-1].keys() | asked.keys()) > PATTERN_BITS:
            groups.append({})
        bits, n = groups[-1], n + 1
        slots: dict[int, list] = {}
        for condition, meets, share in splits:
            slot = slots.setdefault(condition[0], [0, 0, 1.0])
            slot[not meets] |= 1 << bits.setdefault(condition, len(bits))
            slot[2] *= share
        by_size.setdefault(len(slots), []).append((leaf, len(groups) - 1, slots))
    if not n:
        return [], others
    values: dict[int, dict[int, np.ndarray]] = {}
    patterns = np.arange(2**PATTERN_BITS)
    for size, found in by_size.items():
        step = max(1, SHAP_SLOTS // size)
        for k in range(0, len(found), step):
            part = found[k : k + step]
            met, unmet, share = np.array([list(slots.values()) for _, _, slots in part]).transpose(2, 1, 0)
            met, unmet = (bits.astype(np.int64)[..., None] for bits in (met, unmet))
            followed = ((patterns & met) == met) & ((patterns & unmet) == 0)
            gains = _path_gains(np.array([leaf for leaf, _, _ in part]), share, followed)
            for i, (_, group, slots) in enumerate(part):
                for j, feature in enumerate(slots):
                    own = values.setdefault(feature, {})
                    own[group] = own[group] + gains[j, i] if group in own else gains[j, i].copy()
    conditions = {condition: i for i, condition in enumerate(dict.fromkeys(c for bits in groups for c in bits))}
    # Bits that a group doesn't use make no difference to its values.
    asked = np.zeros((PATTERN_BITS, len(groups)), dtype=np.int64)
    for g, bits in enumerate(groups):
        asked[: len(bits), g] = [conditions[c] for c in bits]
    feature, threshold, missing = zip(*conditions)
    lists = [(f, np.array(list(own)), np.array(list(own.values()))) for f, own in values.items()]
    return [Patterns(np.array(feature), np.array(threshold, dtype=float), np.array(missing), asked, lists)], others


def _grouped(paths: list[tuple[float, list[tuple]]]) -> list[Paths]:
    """Paths by their number of features, in blocks of bounded size. Those without splits attribute nothing."""
    by_size: dict[int, list[tuple[float, dict[int, list]]]] = {}
    for leaf, conds in paths:
        slots: dict[int, list] = {}
        for f, threshold, (below, above, missing), share in conds:
            slot = slots.setdefault(f, [np.nan, np.nan, True, 1.0])
            if below and not above:
                # Nothing is below a missing threshold.
                slot[1] = np.fmin(slot[1], -np.inf if np.isnan(threshold) else threshold)
            elif above and not below:
                slot[0] = np.fmax(slot[0], threshold)
            elif not below:
                slot[1] = -np.inf
            slot[2] &= missing
            slot[3] *= share
        by_size.setdefault(len(slots), []).append((leaf, slots))
    by_size.pop(0, None)
    blocks = []
    for size, found in by_size.items():
        step = max(1, SHAP_SLOTS // size)
        for k in range(0, len(found), step):
            part = found[k : k + step]
            low, high, missing, share = np.array([list(s.values()) for _, s in part], dtype=float).transpose(2, 1, 0)
            blocks.append(Paths(np.array([leaf for leaf, _ in part]), np.array([list(s) for _, s in part]).T,
                                np.where(np.isnan(low), -np.inf, low), high, missing.astype(bool), share))
    return blocks
