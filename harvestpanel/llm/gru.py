"""A small gated recurrent network over word ids, in numpy.

The output is factored: a softmax over classes, then one over the words of the
class.  Classes are of two kinds.  The first ones hold width words each, and the
network learns their probabilities.  In the others, words keep fixed shares that
the caller adds; the network only learns the class.

Many documents run side by side in lanes, one after another within a lane.  State
starts at zero with a document and is carried from window to window to its end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

Weights = dict[str, np.ndarray]
_TILE = 1 << 8  # states to one product, so that their logits stay in the processor's cache
_CHUNK = 1 << 15  # weights moved at once, for the same reason
_LOG2_E = np.float32(np.log2(np.e))


def lanes(lengths: np.ndarray, most: int) -> list[list[int]]:
    """Deal documents out to lanes of about equal length, longest lane first."""
    count = max(1, min(most, len(lengths), int(lengths.sum() // max(1, lengths.max(initial=1))) + 1))
    heap = [(0, i) for i in range(count)]
    held: list[list[int]] = [[] for _ in heap]
    for row in np.argsort(-lengths, kind="stable").tolist():
        total, lane = heapq.heappop(heap)
        held[lane].append(row)
        heapq.heappush(heap, (total + int(lengths[row]), lane))
    return [held[lane] for _, lane in sorted(heap, reverse=True) if held[lane]]


def _wide(w: np.ndarray) -> bool:
    """Whether logits may be too large for exp; states lie within 1."""
    return bool(np.abs(w).sum(axis=-2).max() > 80)


def _softmax(states: np.ndarray, w: np.ndarray, picked: np.ndarray, learn: bool, wide: bool) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Natural log probability of the picked column in each row; to learn, also the loss's slopes by state and by weight.

    Takes one matrix of states and one of weights, or as many of each.  Logits of wide weights are cut.
    """
    shares = (states * _LOG2_E) @ w  # powers of 2 are cheaper than those of e
    flat, columns = shares.reshape(-1), shares.shape[-1]
    at = np.arange(0, flat.size, columns) + picked.ravel()
    out = flat.take(at)
    if wide:
        np.minimum(shares, 115, out=shares)
    np.exp2(shares, out=shares)
    total = shares.reshape(-1, columns) @ np.ones(columns, np.float32)
    out = ((out - np.log2(total)) / _LOG2_E).reshape(picked.shape)
    if not learn:
        return out, None, None
    # The slope by logit is each share, less 1 for the picked column; all are divided by the total at the end.
    flat[at] -= total
    part = np.reciprocal(total).reshape(*picked.shape, 1)
    by_state = shares @ np.ascontiguousarray(w.swapaxes(-1, -2))
    by_state *= part
    return out, by_state, (states * part).swapaxes(-1, -2) @ shares


def _batches(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut groups that lie one after another into pieces, and put pieces of about equal length together.

    Gives the group of each piece, the positions in it, and which of these are real: short pieces are filled up.
    """
    pieces = -(-counts // _TILE)
    group = np.repeat(np.arange(len(counts)), pieces)
    within = (np.arange(len(group)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _TILE
    starts, lengths = (np.cumsum(counts) - counts)[group] + within, np.minimum(counts[group] - within, _TILE)
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        longest = int(lengths[order[at]])
        part = order[at : at + max(1, 2 * _TILE // longest)]
        real = np.arange(longest) < lengths[part, None]
        yield group[part], np.where(real, starts[part, None] + np.arange(longest), starts[part, None]), real
        at += len(part)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class Learner:
    """Adam for weights of which a window uses few: others keep their values and moments."""

    def __init__(self, weights: Weights, used: Weights, rate: float):
        self.weights, self.used, self.rate, self.windows = weights, used, rate, 0
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}

    def begin(self, tokens: int) -> None:
        """A window of so many tokens begins."""
        self.windows += 1
        self.tokens = max(1, tokens)
        self.step = np.float32(self.rate * np.sqrt(1 - 0.99**self.windows) / (1 - 0.9**self.windows))

    def update(self, name: str, rows: np.ndarray | None, slope: np.ndarray) -> None:
        """Move the weights at some rows, or at all, against the slope of the window's loss."""
        size = max(1, _CHUNK // slope[0].size)
        for start in range(0, len(slope), size):
            at = np.s_[start : start + size] if rows is None else rows[start : start + size]
            part = slope[start : start + size]
            part *= np.float32(0.1 / self.tokens)
            first, second = (x[at] if rows is None else x.take(at, axis=0) for x in self.moments[name])
            first *= np.float32(0.9)
            first += part
            part *= part  # a hundredth of the slope's square
            second *= np.float32(0.99)
            second += part
            if rows is not None:
                self.moments[name][0][at], self.moments[name][1][at] = first, second
            np.sqrt(second, out=part)
            part += np.float32(1e-7)
            np.divide(first, part, out=part)
            part *= self.step
            self.weights[name][at] -= part
        if name in self.used:
            self.used[name][... if rows is None else rows] = True


class RecurrentModel:
    """Ids from 0 to classes * width - 1 are words of the learned classes; higher ones are the other classes themselves."""

    def __init__(self, classes: int, width: int, others: int, counts: np.ndarray, hidden: int = 16, window: int = 32):
        self.classes, self.width, self.others, self.hidden, self.window = classes, width, others, hidden, window
        self.start = classes * width + others  # as input, stands for the start of a document
        random = np.random.default_rng(7)
        shares = np.log(counts + 1.0)
        inner = shares[: classes * width].reshape(classes, width)
        self.weights: Weights = {
            "input": random.normal(0, 0.1, (self.start + 1, 3 * hidden)),
            "state": random.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
            "class": np.zeros((hidden + 1, classes + others)),
            "word": np.zeros((classes, hidden + 1, width)),
        }
        # The last row meets a constant 1 behind each state.
        own = np.concatenate([np.log(np.exp(inner).sum(axis=1)), shares[classes * width :]])
        self.weights["class"][-1] = own - own.max()
        self.weights["word"][:, -1] = inner - inner.max(axis=1, keepdims=True)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.forget_use()

    def forget_use(self) -> None:
        """From now on, note which inputs and classes are trained."""
        self.used = {"input": np.zeros(self.start + 1, bool), "word": np.zeros(self.classes, bool)}

    def packed(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.weights.values()])

    def packed_use(self) -> np.ndarray:
        """Which of the packed weights were trained."""
        return np.concatenate([np.repeat(self.used.get(k, True), x.size // len(self.used.get(k, [0]))) for k, x in self.weights.items()])

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for name, old in self.weights.items():
            self.weights[name] = values[at : at + old.size].reshape(old.shape).astype(np.float32)
            at += old.size

    def _states(self, ids: np.ndarray, state: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each input, and what going back needs.  Inside, lanes lie side by side."""
        n, w, (steps, count) = self.hidden, np.ascontiguousarray(self.weights["state"].T), ids.shape
        drawn = np.ascontiguousarray(self.weights["input"].take(ids, axis=0).swapaxes(1, 2))
        going = (~starts).astype(np.float32)
        before, inner, new, out = np.empty((4, steps, n, count), np.float32)
        both = drawn[:, : 2 * n]
        for t in range(steps):
            gates = w @ np.multiply(state, going[t], out=before[t])
            inner[t] = gates[2 * n :]
            both[t] += gates[: 2 * n]
            _sigmoid(both[t])
            np.multiply(both[t, :n], inner[t], out=new[t])
            new[t] += drawn[t, 2 * n :]
            np.tanh(new[t], out=new[t])
            state = np.subtract(before[t], new[t], out=out[t])
            state *= both[t, n:]
            state += new[t]
        return np.ascontiguousarray(out.swapaxes(1, 2)), (before, inner, both, new, going)

    def _outputs(self, states: np.ndarray, targets: np.ndarray, learner: Learner | None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target; with a learner, also the slope of the loss by state."""
        w, inner = self.weights, targets < self.classes * self.width
        group = np.where(inner, targets // self.width, targets - self.classes * self.width + self.classes)
        order = np.argsort(group.astype(np.int16 if self.classes < 1 << 14 else np.int64), kind="stable")
        states = np.concatenate([states.take(order, axis=0), np.ones((len(states), 1), np.float32)], axis=1)
        group, words, learn = group[order], targets[order] % self.width, learner is not None
        scores, slopes, total = np.empty(len(group)), np.zeros_like(states), np.zeros_like(w["class"])
        wide = _wide(w["class"])
        for at in range(0, len(group), _TILE):
            part = np.s_[at : at + _TILE]
            scores[part], by_state, by_weight = _softmax(states[part], w["class"], group[part], learn, wide)
            if learn:
                slopes[part] = by_state
                total += by_weight
        counts = np.diff(np.searchsorted(group, np.arange(self.classes + 1)))
        met = np.flatnonzero(counts)
        changes = np.zeros((len(met), *w["word"].shape[1:]), np.float32) if learn else None
        wide = _wide(w["word"])
        for classes, part, real in _batches(counts[met]):
            filled = bool(real[-1, -1])  # pieces come by length, so the last one is the shortest
            own = states.take(part, axis=0)
            if learn and not filled:
                own *= real[..., None]
            found, by_state, by_weight = _softmax(own, w["word"].take(met[classes], axis=0), words.take(part), learn, wide)
            kept = np.s_[:] if filled else np.flatnonzero(real)
            at = part.ravel()[kept]
            scores[at] += found.ravel()[kept]
            if learn:
                slopes[at] = slopes.take(at, axis=0) + by_state.reshape(-1, by_state.shape[-1])[kept]
                for k, change in zip(classes.tolist(), by_weight):
                    changes[k] += change
        if learn:
            learner.update("class", None, total)
            learner.update("word", met if len(met) < self.classes else None, changes)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return scores[back], slopes.take(back, axis=0)[:, :-1] if learn else None

    def _back(self, ids: np.ndarray, steps: tuple, slopes: np.ndarray, learner: Learner) -> None:
        """Backpropagation through the window."""
        n, w, (before, inner, both, new, going) = self.hidden, self.weights["state"], steps
        reset, keep = both[:, :n], both[:, n:]
        by_new = (1 - keep) * (1 - new * new)
        by_reset = inner * reset * (1 - reset)
        by_keep = (before - new) * keep * (1 - keep)
        slopes, later = np.ascontiguousarray(slopes.swapaxes(1, 2)), np.float32(0)
        # Slopes by the gates as the state meets them, and then by the new state's input, which no reset scales.
        gates = np.empty((len(ids), 4 * n, ids.shape[1]), np.float32)
        for t in range(len(ids) - 1, -1, -1):
            slope, own = slopes[t], gates[t]
            slope += later
            np.multiply(slope, by_new[t], out=own[3 * n :])
            np.multiply(own[3 * n :], by_reset[t], out=own[:n])
            np.multiply(slope, by_keep[t], out=own[n : 2 * n])
            np.multiply(own[3 * n :], reset[t], out=own[2 * n : 3 * n])
            later = w @ own[: 3 * n]
            slope *= keep[t]
            later += slope
            later *= going[t]
        learner.update("state", None, (before @ gates[:, : 3 * n].swapaxes(1, 2)).sum(axis=0))
        met, place = np.zeros(self.start + 1, bool), np.empty(self.start + 1, np.int64)
        met[ids] = True
        rows = np.flatnonzero(met)
        place[rows] = np.arange(len(rows))
        at, total = place.take(ids).ravel(), np.empty((len(rows), 3 * n), np.float32)
        for k in range(3 * n):
            total[:, k] = np.bincount(at, weights=gates[:, k if k < 2 * n else k + n].ravel())
        learner.update("input", rows, total)

    def run(self, ids: np.ndarray, lengths: np.ndarray, train: bool = False, most_lanes: int = 512, rate: float = 0.01) -> np.ndarray:
        """Natural log probability of each document; ids holds all documents, each at least one id long.

        With train, weights are updated after each window, by Adam, from the loss at all of its words.
        """
        places, scores = np.cumsum(lengths) - lengths, np.zeros(len(lengths))
        learner = Learner(self.weights, self.used, rate) if train else None
        dealt = lanes(lengths, most_lanes)
        ends = np.array([sum(int(lengths[r]) for r in rows) for rows in dealt])
        targets = np.zeros((len(dealt), int(ends.max())), np.int32)
        owner, starts = np.zeros(targets.shape, np.int32), np.zeros(targets.shape, bool)
        for lane, rows in enumerate(dealt):
            at = 0
            for row in rows:
                end = at + int(lengths[row])
                targets[lane, at:end] = ids[places[row] : places[row] + lengths[row]]
                owner[lane, at:end], starts[lane, at] = row, True
                at = end
        inputs = np.where(starts, self.start, np.pad(targets, ((0, 0), (1, 0)))[:, :-1])
        state = np.zeros((self.hidden, len(dealt)), np.float32)
        window = self.window if train else 4 * self.window  # scores don't depend on it
        for at in range(0, targets.shape[1], window):
            live = int(np.searchsorted(-ends, -at))  # lanes are sorted by length
            part = np.s_[:live, at : at + window]
            x, y, fresh = inputs[part].T, targets[part].T, starts[part].T
            real = np.arange(at, at + len(x))[:, None] < ends[:live]
            out, steps = self._states(x, state[:, :live], fresh)
            state = out[-1].T
            if learner:
                learner.begin(int(real.sum()))
            found, slopes = self._outputs(out[real], y[real], learner)
            scores += np.bincount(owner[part].T[real], weights=found, minlength=len(lengths))
            if learner:
                full = np.zeros_like(out)
                full[real] = slopes
                self._back(x, steps, full, learner)
        return scores
