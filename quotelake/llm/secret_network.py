"""A small convolutional network over characters that tells secrets from other long strings.

The network sees a candidate together with the text before and behind it. Characters inside the
candidate have codes of their own, so the same letter can mean different things there. One layer
of filters, the strongest response of each filter, and a weighted sum give the score. Everything
is plain numpy: a model is a dictionary of arrays, which tasks can use without this package.
"""

from __future__ import annotations

import numpy as np

from quotelake.executors import ship_by_value

ship_by_value(__name__)

BEFORE, INSIDE, BEHIND = 24, 48, 8  # characters shown; longer candidates are shown piece by piece
KINDS = 98  # printable ASCII, other ASCII, other letters, everything else
WIDTH, DEPTH, FILTERS = 5, 8, 32
# Share of known secrets, held back from training, that a threshold has to catch.
RECALL = 0.95


def _codes(text: str, size: int, inside: bool, right: bool = False) -> np.ndarray:
    """Codes of a piece of text, filled up with 0 on the left if ``right``, else behind."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = np.where((points >= 32) & (points < 127), points.astype(np.int64) - 30, np.where(points < 128, 1, 97))
    out = np.zeros(size, np.uint8)
    out[size - len(kind) if right else 0: size if right else len(kind)] = kind + (KINDS if inside else 0)
    return out


def encode(before: str, value: str, behind: str) -> np.ndarray:
    """One row of codes for each piece of the candidate ``value``, together covering all of it."""
    pieces = [value[max(0, min(i, len(value) - INSIDE)):][:INSIDE] for i in range(0, max(len(value), 1), INSIDE)]
    left, right = _codes(before[-BEFORE:], BEFORE, False, right=True), _codes(behind[:BEHIND], BEHIND, False)
    return np.stack([np.concatenate((left, _codes(p, INSIDE, True), right)) for p in pieces])


def _filtered(model: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response and where it is."""
    shown = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)
    patches = model["letters"][shown].reshape(*shown.shape[:2], WIDTH * DEPTH)
    responses = patches @ model["filters"] + model["offsets"]
    return responses.max(axis=1), responses.argmax(axis=1)


def raw_scores(model: dict, codes: np.ndarray, rows: int = 512) -> np.ndarray:
    """The network's output for rows of codes, a few at a time to bound memory."""
    parts = [np.maximum(_filtered(model, codes[i:i + rows])[0], 0) @ model["weights"] + model["bias"] for i in range(0, len(codes), rows)]
    return np.concatenate(parts) if parts else np.empty(0)


def _train(codes: np.ndarray, secret: np.ndarray, epochs: int, seed: int) -> dict:
    """Fit by gradient descent with momentum and scaled steps (Adam), both classes weighing alike."""
    rng = np.random.default_rng(seed)
    model = {"letters": rng.normal(0, 0.5, (2 * KINDS + 1, DEPTH)), "filters": rng.normal(0, 0.3, (WIDTH * DEPTH, FILTERS)),
             "offsets": np.zeros(FILTERS), "weights": rng.normal(0, 0.3, FILTERS), "bias": np.zeros(1)}
    weight = np.where(secret, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(codes))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            strongest, at = _filtered(model, codes[batch])
            active = np.maximum(strongest, 0)
            wrong = (1 / (1 + np.exp(-(active @ model["weights"] + model["bias"]))) - secret[batch]) * weight[batch] / len(batch)
            back = wrong[:, None] * model["weights"] * (strongest > 0)
            shown = codes[batch][np.arange(len(batch))[:, None, None], at[:, :, None] + np.arange(WIDTH)]
            patches = model["letters"][shown].reshape(len(batch), FILTERS, WIDTH * DEPTH)
            slope = {"weights": active.T @ wrong, "bias": wrong.sum(keepdims=True), "offsets": back.sum(axis=0),
                     "filters": np.einsum("nf,nfk->kf", back, patches), "letters": np.zeros_like(model["letters"])}
            np.add.at(slope["letters"], shown, (back[:, :, None] * model["filters"].T).reshape(*shown.shape, DEPTH))
            step += 1
            for k in model:
                mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
                square[k] = 0.999 * square[k] + 0.001 * slope[k] ** 2
                model[k] = model[k] - 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def _calibrate(scores: np.ndarray, secret: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities: a logistic fit with slightly softened labels."""
    yes, no = secret.sum(), (~secret).sum()
    goal = np.where(secret, (yes + 1) / (yes + 2), 1 / (no + 2))
    fit, x = np.array([1.0, 0.0]), np.stack((scores, np.ones(len(scores))), axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, x.T @ (p - goal) + 1e-3 * (fit - [1.0, 0.0])), -1, 1)
    return float(fit[0]), float(fit[1])


def fit_network(findings: list[tuple[str, str, str, bool]], epochs: int = 12, seed: int = 7) -> dict | None:
    """Learn from labelled findings (text before, value, text behind, whether it is a secret).

    Every fifth finding is held back. These calibrate the scores. The threshold starts at the
    highest probability that still catches ``RECALL`` of the secrets among them, and is lowered
    as far as that lets in no further string that is none. Each secret is also shown amid the
    text around some other string, so that its looks count and not only the words that announce
    it. Returns None unless both kinds occur in both parts.
    """
    rng = np.random.default_rng(seed)
    held = [f for i, f in enumerate(findings) if i % 5 == 4]
    learn = [f for i, f in enumerate(findings) if i % 5 != 4]
    if any(len({f[3] for f in part}) < 2 for part in (held, learn)):
        return None
    plain = [f for f in learn if not f[3]]
    for part in (learn, held):
        part += [(*(plain[rng.integers(len(plain))][i] if i != 1 else f[1] for i in range(3)), True) for f in part if f[3]]

    def laid_out(part):
        rows = [encode(*f[:3]) for f in part]
        return np.concatenate(rows), np.repeat([f[3] for f in part], [len(r) for r in rows])

    model = _train(*laid_out(learn), epochs, seed)
    codes, secret = laid_out(held)
    scores = raw_scores(model, codes)
    model["slope"], model["offset"] = _calibrate(scores, secret)
    caught, others = np.sort(_probability(model, scores[secret])), _probability(model, scores[~secret])
    strictest = caught[int((1 - RECALL) * len(caught))]
    near = others[others < strictest].max(initial=0.0)
    model["threshold"] = float((near + caught[caught > near].min()) / 2)
    return model


def _probability(model: dict, scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(model["slope"] * scores + model["offset"], -30, 30)))


def secret_probability(model: dict, candidates: list[tuple[str, str, str]]) -> np.ndarray:
    """Calibrated probability of each (text before, value, text behind): that of its most suspicious piece."""
    if not candidates:
        return np.empty(0)
    rows = [encode(*c) for c in candidates]
    found = _probability(model, raw_scores(model, np.concatenate(rows)))
    return np.maximum.reduceat(found, np.cumsum([0] + [len(r) for r in rows[:-1]]))
