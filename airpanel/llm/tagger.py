"""A character tagger in numpy: a bidirectional LSTM whose tags are tied by CRF transitions.

Gates use x / (1 + |x|) instead of the hyperbolic tangent, which keeps their shape at a fraction of the
cost. Character code 0 stands for no text: its fixed gates clear the state, so what lies beyond it
has no influence.
"""

from __future__ import annotations

import numpy as np

CODES = 128
HIDDEN = 6
TRAITS = 8
CORE = 448
MARGIN = 32
STRETCHES = 1 << 14

Params = dict[str, np.ndarray]


def encode(text: str) -> np.ndarray:
    """One code per code point: ASCII as it is, everything else as one letter."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return np.where((points == 0) | (points >= CODES), 1, points).astype(np.uint8)


def start(tags: int, rng: np.random.Generator) -> Params:
    p: Params = {"tie": np.zeros((tags, tags)), "base": np.zeros(tags), "traits": rng.normal(0, 1, (CODES, TRAITS))}
    for d in "fb":
        p["in" + d] = rng.normal(0, 0.4, (TRAITS + 1, 4 * HIDDEN))
        p["in" + d][-1] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember by default
        p["own" + d] = rng.normal(0, 0.4, (HIDDEN, 4 * HIDDEN))
        p["out" + d] = rng.normal(0, 0.4, (HIDDEN, tags))
    return {k: v.astype(np.float32) for k, v in p.items()}


def _traits(p: Params) -> np.ndarray:
    """What is known of each code: its learned traits, a constant, and whether it stands for no text."""
    fixed = np.zeros((CODES, 2), np.float32)
    fixed[:, 0], fixed[0] = 1, (0, 1)
    known = np.hstack([p["traits"], fixed])
    known[0, :TRAITS] = 0
    return known


def _gates(weights: np.ndarray) -> np.ndarray:
    """The weights of the traits; for no text: take in nothing, forget everything, give out nothing."""
    return np.vstack([weights, np.repeat(np.float32([-1e7, 0]), [3 * HIDDEN, HIDDEN])])


def _run(codes: np.ndarray, table: np.ndarray, own: np.ndarray, out: np.ndarray, scores: np.ndarray, order: range,
         keep: list) -> None:
    """One direction over (time, batch) codes for training: adds each step's tag scores and keeps the step."""
    h = np.zeros((codes.shape[1], HIDDEN), np.float32)
    c = np.zeros_like(h)
    for t in order:
        a = table.take(codes[t], axis=0)
        a += h @ own
        size = np.abs(a)
        size += 1
        a /= size
        gate = a[:, :3 * HIDDEN] * 0.5
        gate += 0.5
        before, last = c, h
        c = gate[:, HIDDEN:2 * HIDDEN] * c
        c += gate[:, :HIDDEN] * a[:, 3 * HIDDEN:]
        s = c / (1 + np.abs(c))
        h = gate[:, 2 * HIDDEN:] * s
        scores[t] += (h @ out).T
        keep.append((t, a, gate, before, last, s, h))


def _read(codes: np.ndarray, traits: np.ndarray, gates: np.ndarray, own: np.ndarray, out: np.ndarray, scores: np.ndarray, order: range) -> None:
    """What ``_run`` adds to the scores, with one row per unit so that every operation is on whole rows.

    Gates are kept as twice their value; the halves are taken together, or moved into the weights.
    """
    n, batch = HIDDEN, codes.shape[1]
    both = np.ascontiguousarray(np.vstack([own / 2, gates]).T)
    out = np.ascontiguousarray(out.T) / 2
    seen = np.zeros((both.shape[1], batch), np.float32)  # the last output above the traits of the next character
    h, c, s, g = seen[:n], *(np.zeros((n, batch), np.float32) for _ in range(3))
    a, size = (np.empty((4 * n, batch), np.float32) for _ in range(2))
    tags, known = np.empty((len(out), batch), np.float32), np.empty((batch, traits.shape[1]), np.float32)
    for t in order:
        traits.take(codes[t], axis=0, out=known, mode="clip")
        seen[n:] = known.T
        np.matmul(both, seen, out=a)
        np.abs(a, out=size)
        size += 1
        a /= size
        a[:3 * n] += 1
        c *= a[n:2 * n]
        np.multiply(a[:n], a[3 * n:], out=g)
        c += g
        c *= 0.5
        np.abs(c, out=s)
        s += 1
        np.divide(c, s, out=s)
        np.multiply(a[2 * n:3 * n], s, out=h)
        np.matmul(out, h, out=tags)
        scores[t] += tags


def tag_scores(codes: np.ndarray, p: Params, keep: dict | None = None) -> np.ndarray:
    """(time, tags, batch); outside the text only tag 0 is possible."""
    steps, tags = len(codes), len(p["base"])
    scores = np.empty((steps, tags, codes.shape[1]), np.float32)
    scores[:] = p["base"][:, None]
    traits = _traits(p)
    for d, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        gates, own, out = _gates(p["in" + d]), p["own" + d], p["out" + d]
        if keep is None:
            _read(codes, traits, gates, own, out, scores, order)
        else:
            _run(codes, traits @ gates, own, out, scores, order, keep.setdefault(d, []))
    scores[:, 0] += (codes == 0) * np.float32(1e4)
    return scores


def _undecided(scores: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The places where another tag than 0 may win.

    Leaving tag 0 for a stretch gains at most the transitions in and out, those within, and what the scores give.
    Running sums tell for every place what the best stretch over it could gain; where that is a loss, the
    best sequence surely has tag 0.
    """
    gain = (tie - tie[0, 0]).astype(float)
    way, within, back = gain[0, 1:].max(), gain[1:, 1:].max(), gain[1:, 0].max()
    other = scores[:, 1].copy()
    for tag in scores.T[2:]:
        np.maximum(other, tag, out=other)
    step = within + (other - scores[:, 0]).astype(float)
    sums = np.concatenate([[0.0], np.cumsum(step)])
    before = sums[1:] - np.minimum.accumulate(sums[:-1])
    after = np.maximum.accumulate(sums[:0:-1])[::-1] - sums[:-1]
    return before + after - step + way + back - within > -1e-3


def best_tags(scores: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The best sequence of tags for (time, tags) scores by Viterbi; tag 0 stands before and after it.

    Only undecided stretches are decoded, those of similar length together.
    """
    out = np.zeros(len(scores), np.uint8)
    edges = np.flatnonzero(np.diff(_undecided(scores, tie), prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    order = np.argsort(lengths, kind="stable")
    while len(order):
        most = min(np.searchsorted(lengths[order], lengths[order[0]] * 5 // 4 + 4, "right"), STRETCHES)
        group, order = order[:most], order[most:]
        steps = np.arange(lengths[group[-1]] + 1)
        inside = steps[:, None] < lengths[group]
        places = np.minimum(starts[group] + steps[:, None], len(scores) - 1)
        own = scores[places].transpose(0, 2, 1)
        own = np.where(inside[:, None], own, np.where(np.arange(len(tie)) == 0, 0, np.float32(-1e9))[:, None])
        found = _viterbi(np.ascontiguousarray(own), tie)
        out[places[inside]] = found[inside]
    return out


def _viterbi(scores: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """The best tags for every column of (time, tags, column) scores after tag 0."""
    steps, tags, batch = scores.shape
    came = np.zeros(scores.shape, np.uint8)
    now, ties = scores[0] + tie[0][:, None], tie[:, :, None]
    for t in range(1, steps):
        ways = now[:, None] + ties
        came[t] = ways.argmax(axis=0)
        now = ways.max(axis=0)
        now += scores[t]
    column, found, out = np.arange(batch), now.argmax(axis=0), np.zeros((steps, batch), np.uint8)
    out[-1] = found
    for t in range(steps - 1, 0, -1):
        found = came[t, found, column]
        out[t - 1] = found
    return out


def _add(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def gradient(codes: np.ndarray, tags: np.ndarray, p: Params) -> tuple[float, Params]:
    """The mean negative log-likelihood of the tags, and its gradient."""
    keep: dict = {}
    scores, tie = tag_scores(codes, p, keep).transpose(0, 2, 1).astype(np.float64), p["tie"].astype(np.float64)
    steps, batch, n = scores.shape
    ahead, back = np.zeros_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, steps):
        ahead[t] = scores[t] + _add(ahead[t - 1][:, :, None] + tie, 1)
        back[-t - 1] = _add((back[-t] + scores[-t])[:, None, :] + tie, 2)
    total = _add(ahead[-1], 1)
    column = np.arange(batch)
    gold = np.take_along_axis(scores, tags[:, :, None], 2).sum() + tie[tags[:-1], tags[1:]].sum()
    d = np.exp(ahead + back - total[:, None])
    d[np.arange(steps)[:, None], column, tags] -= 1
    pairs = np.exp(ahead[:-1, :, :, None] + tie + (scores + back)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
    np.subtract.at(pairs, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    d = (d / batch).astype(np.float32)
    g: Params = {"tie": pairs / batch, "base": d.sum((0, 1)), "traits": np.zeros_like(p["traits"])}
    for way in "fb":
        own, out = (np.zeros_like(p[k + way]) for k in ("own", "out"))
        table = np.zeros((CODES, 4 * HIDDEN), np.float32)
        dh, dc = np.zeros((batch, HIDDEN), np.float32), np.zeros((batch, HIDDEN), np.float32)
        for t, a, gate, before, last, s, h in reversed(keep[way]):
            out += h.T @ d[t]
            dh = dh + d[t] @ p["out" + way].T
            dc = dc + dh * gate[:, 2 * HIDDEN:] * (1 - np.abs(s)) ** 2
            da = np.hstack([0.5 * dc * a[:, 3 * HIDDEN:], 0.5 * dc * before, 0.5 * dh * s, dc * gate[:, :HIDDEN]])
            da *= (1 - np.abs(a)) ** 2
            own += last.T @ da
            np.add.at(table, codes[t], da)
            dh, dc = da @ p["own" + way].T, dc * gate[:, HIDDEN:2 * HIDDEN]
        table[0] = 0
        g["traits"] += table @ p["in" + way][:TRAITS].T
        g |= {"in" + way: _traits(p)[:, :-1].T @ table, "own" + way: own, "out" + way: out}
    return float(total.sum() - gold) / batch, g


def fit(codes: np.ndarray, tags: np.ndarray, n_tags: int, rounds: int = 800, batch: int = 96, rate: float = 0.02,
        seed: int = 3) -> Params:
    """Parameters from (example, time) codes and tags, by Adam with a falling rate."""
    rng = np.random.default_rng(seed)
    p = start(n_tags, rng)
    first, second = ({k: np.zeros(v.shape) for k, v in p.items()} for _ in (0, 1))
    for step in range(1, rounds + 1):
        rows = rng.integers(0, len(codes), batch)
        _, g = gradient(codes[rows].T, tags[rows].T.astype(np.int64), p)
        norm = np.sqrt(sum(float((v.astype(float) ** 2).sum()) for v in g.values()))
        for k, v in g.items():
            v = v * min(1.0, 5.0 / (norm + 1e-9))
            first[k] = 0.9 * first[k] + 0.1 * v
            second[k] = 0.99 * second[k] + 0.01 * v * v
            move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
            p[k] = (p[k] - rate * (1 - step / (rounds + 1)) * move).astype(np.float32)
    return p


def tag(texts: list[np.ndarray], p: Params) -> list[np.ndarray]:
    """Tags for every character of every text.

    A text is read in windows that overlap by twice MARGIN; each character takes its scores from the
    window in which it lies farthest from an edge. The joined scores are decoded as one sequence per text.
    """
    windows = [len(t) // CORE + 1 for t in texts]  # with room for a place without text, which parts it from the next
    at = np.concatenate([[0], np.cumsum(windows)]).astype(int)
    codes = np.zeros((at[-1], CORE + 2 * MARGIN), np.uint8)
    for text, first, n in zip(texts, at, windows):
        line = np.zeros(n * CORE + 2 * MARGIN, np.uint8)
        line[MARGIN:MARGIN + len(text)] = text
        codes[first:first + n] = np.lib.stride_tricks.sliding_window_view(line, CORE + 2 * MARGIN)[::CORE][:n]
    if not len(codes):
        return []
    scores = tag_scores(np.ascontiguousarray(codes.T), p)[MARGIN:-MARGIN]
    found = best_tags(scores.transpose(2, 0, 1).reshape(-1, scores.shape[1]), p["tie"])
    return [found[first * CORE:first * CORE + len(text)] for text, first in zip(texts, at)]
