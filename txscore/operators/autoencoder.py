"""Dense autoencoder: forward pass with stored weights.

The network is read to the driver once (``layer, unit`` rows; a size fixed
by the architecture) and broadcast. Each Arrow batch is multiplied through
the layers with NumPy, so a batch of ten thousand rows is four matrix
products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txscore.operators.forest import PackedForest, vector_matrix


class DenseNetwork:
    """Layers as (weights: out x in, bias: out, activation) in order."""

    def __init__(self, layers: list[tuple[np.ndarray, np.ndarray, str]]):
        self.layers = layers

    @classmethod
    def from_rows(cls, rows: list[dict]) -> "DenseNetwork":
        by_layer: dict[int, list[dict]] = {}
        for r in rows:
            by_layer.setdefault(int(r["layer"]), []).append(r)
        layers = []
        for layer in sorted(by_layer):
            units = sorted(by_layer[layer], key=lambda r: r["unit"])
            w = np.array([u["weights"] for u in units], dtype=np.float64)
            b = np.array([u["bias"] for u in units], dtype=np.float64)
            layers.append((w, b, units[0]["activation"]))
        return cls(layers)

    def to_rows(self) -> list[tuple[int, int, str, float, list[float]]]:
        out = []
        for i, (w, b, act) in enumerate(self.layers, start=1):
            for u in range(w.shape[0]):
                out.append((i, u, act, float(b[u]), [float(v) for v in w[u]]))
        return out

    @property
    def n_parameters(self) -> int:
        return int(sum(w.size + b.size for w, b, _ in self.layers))

    def forward(self, x: np.ndarray) -> np.ndarray:
        h = x
        for w, b, act in self.layers:
            h = h @ w.T + b
            if act == "relu":
                h = np.maximum(h, 0.0)
        return h


def collect_network(layers: DataFrame) -> DenseNetwork:
    rows = layers.select("layer", "unit", "activation", "bias", "weights").collect()
    return DenseNetwork.from_rows([r.asDict() for r in rows])


def _forward_batches(net_bc, key: str, width: int, with_arrays: bool):
    def run(batches):
        net = DenseNetwork(net_bc.value)
        for batch in batches:
            x, ok = vector_matrix(batch, "features", width)
            m = x.shape[0]
            recon = np.full((m, width), np.nan)
            if ok.any():
                recon[ok] = net.forward(x[ok])
            err = np.mean((x - recon) ** 2, axis=1)
            cols = [batch.column(batch.schema.get_field_index(key))]
            names = [key]
            if with_arrays:
                offsets = pa.array(np.arange(0, (m + 1) * width, width, dtype=np.int32))
                recon_arr = pa.ListArray.from_arrays(offsets, pa.array(recon.ravel(), type=pa.float64()), mask=pa.array(~ok))
                cols += [batch.column(batch.schema.get_field_index("features")), recon_arr]
                names += ["scaled", "reconstruction"]
            else:
                cols += [pa.array(err, mask=~ok, type=pa.float64()),
                         batch.column(batch.schema.get_field_index("label")).cast(pa.int32())]
                names += ["error", "label"]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return run


def reconstruct(scaled: DataFrame, network: DenseNetwork, key: str = "row_id", width: int = 30) -> DataFrame:
    """``key, scaled, reconstruction``; rows with a null or NaN feature get a
    null reconstruction."""
    bc = scaled.sparkSession.sparkContext.broadcast(network.layers)
    key_type = scaled.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, scaled array<double>, reconstruction array<double>"
    return scaled.select(key, "features").mapInArrow(_forward_batches(bc, key, width, True), schema)


def reconstruction_errors(scaled: DataFrame, network: DenseNetwork, key: str = "row_id", width: int = 30) -> DataFrame:
    """``key, error, label``: mean squared reconstruction error per row."""
    bc = scaled.sparkSession.sparkContext.broadcast(network.layers)
    key_type = scaled.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, error double, label int"
    return scaled.select(key, "features", F.col("label").cast("int").alias("label")).mapInArrow(
        _forward_batches(bc, key, width, False), schema
    )


def explain_errors(reconstructed: DataFrame, terms: list[tuple[str, float, float]], top: int) -> DataFrame:
    """The ``top`` features with the largest share of each row's squared error.

    Adds ``rank``, ``position`` and ``feature``, ``expected`` (the reconstruction
    in the feature's own unit, by the scaler's ``terms``) and ``share`` to the
    output of ``reconstruct``. Ties go to the feature that comes first.
    """
    parts = F.zip_with("scaled", "reconstruction", lambda x, y: (x - y) * (x - y))
    rows = reconstructed.withColumn("_parts", parts).withColumn("_sum", F.aggregate("_parts", F.lit(0.0), lambda a, b: a + b))
    ordered = F.array_sort(F.transform("_parts", lambda part, i: F.struct((-part).alias("minus"), i.alias("position"))))
    ranked = rows.select("*", F.posexplode(F.slice(ordered, 1, top)).alias("_rank", "_part"))
    position = F.col("_part.position")
    of_feature = lambda values: F.get(F.array(*[F.lit(v) for v in values]), position)
    names, means, scales = zip(*terms)
    return ranked.select(
        *reconstructed.columns,
        (F.col("_rank") + 1).alias("rank"),
        position.alias("position"),
        of_feature(names).alias("feature"),
        (F.get("reconstruction", position) * of_feature(scales) + of_feature(means)).alias("expected"),
        F.try_divide(-F.col("_part.minus"), "_sum").alias("share"),
    )


def score_with_both(scaled: DataFrame, forest, network: DenseNetwork, key: str = "row_id", width: int = 30) -> DataFrame:
    """``key, score, error, label`` from the forest and the network in one
    Python pass over each Arrow batch."""
    sc = scaled.sparkSession.sparkContext
    forest_bc, net_bc = sc.broadcast(forest.state()), sc.broadcast(network.layers)
    key_type = scaled.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, score double, error double, label int"

    def run(batches):
        f, net = PackedForest.from_state(forest_bc.value), DenseNetwork(net_bc.value)
        for batch in batches:
            x, ok = vector_matrix(batch, "features", width)
            score = np.full(x.shape[0], np.nan)
            err = np.full(x.shape[0], np.nan)
            if ok.any():
                score[ok] = f.score(f.mean_path(x[ok]))
                err[ok] = np.mean((x[ok] - net.forward(x[ok])) ** 2, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(batch.schema.get_field_index(key)),
                    pa.array(score, mask=~ok, type=pa.float64()),
                    pa.array(err, mask=~ok, type=pa.float64()),
                    batch.column(batch.schema.get_field_index("label")).cast(pa.int32()),
                ],
                names=[key, "score", "error", "label"],
            )

    return scaled.select(key, "features", F.col("label").cast("int").alias("label")).mapInArrow(run, schema)


# --- training --------------------------------------------------------------------

HIDDEN = (14, 7, 14)
L1_ACTIVITY = 1e-5
ADAM = {"lr": 1e-3, "beta1": 0.9, "beta2": 0.999, "eps": 1e-7}


def glorot_network(width: int, hidden: tuple[int, ...], seed: int) -> DenseNetwork:
    """Glorot-uniform weights, zero biases; ReLU hidden layers, linear output."""
    rng = np.random.default_rng(seed)
    sizes = [width, *hidden, width]
    layers = []
    for i, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
        limit = np.sqrt(6.0 / (n_in + n_out))
        w = rng.uniform(-limit, limit, size=(n_out, n_in))
        act = "linear" if i == len(sizes) - 2 else "relu"
        layers.append((w, np.zeros(n_out), act))
    return DenseNetwork(layers)


def loss_and_gradients(layers, x: np.ndarray, l1: float):
    """Mean squared error plus the L1 penalty on the first hidden layer's
    activations (per-row sum, batch mean); returns ``(loss, mse, grads)``
    with one ``(dW, db)`` per layer."""
    acts = [x]
    pre = []
    h = x
    for w, b, act in layers:
        z = h @ w.T + b
        pre.append(z)
        h = np.maximum(z, 0.0) if act == "relu" else z
        acts.append(h)
    n, d = x.shape
    diff = acts[-1] - x
    mse = float(np.mean(diff**2))
    penalty = l1 * float(np.sum(np.abs(acts[1]))) / n
    grads = [None] * len(layers)
    delta = 2.0 * diff / (n * d)
    for i in range(len(layers) - 1, -1, -1):
        w, b, act = layers[i]
        if act == "relu":
            delta = delta * (pre[i] > 0)
        grads[i] = (delta.T @ acts[i], delta.sum(axis=0))
        if i > 0:
            delta = delta @ w
            if i == 1:
                delta = delta + l1 * np.sign(acts[1]) / n
    return mse + penalty, mse, grads


def adam_steps(layers, moments, step: int, x: np.ndarray, batch: int, l1: float = L1_ACTIVITY, adam=ADAM):
    """Minibatch Adam over the rows of ``x`` in the given order; returns the
    new layers, moments, step count and the summed (loss x rows)."""
    layers = [(w.copy(), b.copy(), a) for w, b, a in layers]
    moments = [((mw.copy(), vw.copy()), (mb.copy(), vb.copy())) for (mw, vw), (mb, vb) in moments]
    total = 0.0
    for start in range(0, x.shape[0], batch):
        xb = x[start : start + batch]
        loss, _, grads = loss_and_gradients(layers, xb, l1)
        total += loss * xb.shape[0]
        step += 1
        corr1 = 1 - adam["beta1"] ** step
        corr2 = 1 - adam["beta2"] ** step
        for i, ((w, b, a), (gw, gb)) in enumerate(zip(layers, grads)):
            (mw, vw), (mb, vb) = moments[i]
            mw = adam["beta1"] * mw + (1 - adam["beta1"]) * gw
            vw = adam["beta2"] * vw + (1 - adam["beta2"]) * gw**2
            mb = adam["beta1"] * mb + (1 - adam["beta1"]) * gb
            vb = adam["beta2"] * vb + (1 - adam["beta2"]) * gb**2
            w = w - adam["lr"] * (mw / corr1) / (np.sqrt(vw / corr2) + adam["eps"])
            b = b - adam["lr"] * (mb / corr1) / (np.sqrt(vb / corr2) + adam["eps"])
            layers[i] = (w, b, a)
            moments[i] = ((mw, vw), (mb, vb))
    return layers, moments, step, total


def adam_epoch(layers, moments, step: int, x: np.ndarray, batch: int, rng, l1: float = L1_ACTIVITY, adam=ADAM):
    """One epoch of shuffled minibatch Adam over an in-memory matrix."""
    return adam_steps(layers, moments, step, x[rng.permutation(x.shape[0])], batch, l1, adam)


def zero_moments(layers):
    return [((np.zeros_like(w), np.zeros_like(w)), (np.zeros_like(b), np.zeros_like(b))) for w, b, _ in layers]


def pack_state(layers, moments) -> np.ndarray:
    """All weights, biases and moments as one vector."""
    return np.concatenate([part.ravel() for (w, b, _), (mw, mb) in zip(layers, moments) for part in (w, b, *mw, *mb)])


def unpack_state(vector: np.ndarray, layers):
    """``(layers, moments)`` from a vector of ``pack_state``, in the shapes of ``layers``."""
    found, at = [], 0
    for w, b, act in layers:
        parts = []
        for shape in (w.shape, b.shape, w.shape, w.shape, b.shape, b.shape):
            parts.append(vector[at : at + int(np.prod(shape))].reshape(shape))
            at += parts[-1].size
        found.append(((parts[0], parts[1], act), (tuple(parts[2:4]), tuple(parts[4:6]))))
    return [layer for layer, _ in found], [moments for _, moments in found]


def _shard_trainer(state_bc, width: int, batch: int, adam: dict):
    """Minibatch Adam from the broadcast state over the rows of one shard as
    they stream in, holding at most one Arrow batch plus one minibatch in
    memory. Emits one row: the shard, its rows, steps and summed loss, and the
    new state."""

    def run(batches):
        layers, moments, step = state_bc.value
        before, rows, total, shard = step, 0, 0.0, None
        carry = np.zeros((0, width))
        for rb in batches:
            x, ok = vector_matrix(rb, "features", width)
            shard = rb.column("shard")[0].as_py() if rb.num_rows else shard
            x = np.vstack([carry, x[ok]])
            full = (x.shape[0] // batch) * batch
            if full:
                layers, moments, step, t = adam_steps(layers, moments, step, x[:full], batch, adam=adam)
                rows, total = rows + full, total + t
            carry = x[full:]
        if carry.shape[0]:
            layers, moments, step, t = adam_steps(layers, moments, step, carry, batch, adam=adam)
            rows, total = rows + carry.shape[0], total + t
        if rows:
            yield pa.RecordBatch.from_pydict(
                {"shard": [shard], "rows": [rows], "steps": [step - before], "loss_sum": [total], "state": [pack_state(layers, moments)]}
            )

    return run


def average_states(trained: DataFrame) -> tuple[np.ndarray, int, float, int]:
    """The states of all shards averaged by their rows, with the rows, the
    summed loss and the most steps of a shard.

    Numbers are added in the order of the shards, so a rerun gives the same
    network to the last bit.
    """
    in_order = F.array_sort(F.collect_list(F.struct("shard", (F.col("v") * F.col("rows")).alias("x"))))
    summed = F.aggregate(in_order, F.lit(0.0), lambda total, part: total + part["x"])
    numbers = F.concat(F.array(F.lit(1.0), F.col("loss_sum") / F.col("rows")), F.col("state"))
    saved = trained.select("shard", "rows", "steps", F.posexplode(numbers).alias("i", "v"))
    found = saved.groupBy("i").agg(summed.alias("x"), F.max("steps").alias("steps")).orderBy("i").collect()
    if not found:
        raise ValueError("no complete training rows")
    values = np.array([r["x"] for r in found])
    return values[2:] / values[0], int(values[0]), float(values[1]), int(found[0]["steps"])


# Training rows are dealt to shards of SHARD_ROWS at least, up to MOST_SMALL_SHARDS
# of them; beyond that, shards first grow to LARGE_SHARD_ROWS.
SHARD_ROWS = 1_000
MOST_SMALL_SHARDS = 8
LARGE_SHARD_ROWS = 100_000
# Steps that a shard takes on its own before the states are averaged.
ROUND_STEPS = 1_000


def fit_autoencoder(
    train: DataFrame,
    key: str = "row_id",
    width: int = 30,
    hidden: tuple[int, ...] = HIDDEN,
    epochs: int = 10,
    batch: int = 256,
    validation: float = 0.1,
    seed: int = 42,
    shard_rows: int = SHARD_ROWS,
):
    """Train the autoencoder on rows ``key, features``; returns
    ``(network, losses)`` with one ``(epoch, train_loss, val_loss)`` per
    epoch.

    Rows whose seeded hash falls in the lowest ``validation`` share are held
    out. All others are dealt to shards by hash and saved. In every round each
    shard runs minibatch Adam from the same state over its next rows, in a new
    seeded order, and the states are averaged by rows. ``k`` shards (up to
    eight) split a minibatch between them, so an epoch has as many steps as on
    one machine, and the rate grows with the square root of ``k``, which the
    noise of the smaller minibatches allows. With one shard this is ordinary
    Adam. Number and content of the shards follow from the rows alone, not
    from the cluster.
    """
    from txscore.session import cut_lineage

    spark = train.sparkSession
    sc = spark.sparkContext
    number = lambda salt: F.xxhash64(F.lit(seed).cast("bigint"), F.lit(salt).cast("bigint"), F.col(key))
    uniform = lambda salt: F.shiftrightunsigned(number(salt), 11).cast("double") / F.lit(float(2**53))
    tagged = train.select(key, "features", (uniform(-1) < F.lit(validation)).alias("_val"))
    n_train = tagged.where(~F.col("_val")).count()
    shards = max(1, min(n_train // shard_rows, MOST_SMALL_SHARDS), n_train // LARGE_SHARD_ROWS)
    split = min(shards, MOST_SMALL_SHARDS)
    local_batch = max(1, batch // split)
    adam = {**ADAM, "lr": ADAM["lr"] * split**0.5}
    rounds = max(1, round(n_train / shards / local_batch / ROUND_STEPS))
    dealt = tagged.where(~F.col("_val")).select(key, "features", F.pmod(number(-2), F.lit(shards)).cast("int").alias("shard"))
    train_rows = cut_lineage(dealt.repartitionById(shards, F.col("shard")))
    val_rows = tagged.where(F.col("_val")).select(key, "features", F.lit(0).alias("label"))
    net = glorot_network(width, hidden, seed)
    moments = zero_moments(net.layers)
    step = 0
    history = []
    for epoch in range(1, epochs + 1):
        seen, loss = 0, 0.0
        for turn in range(rounds):
            state_bc = sc.broadcast((net.layers, moments, step))
            own = train_rows.where(F.floor(uniform(epoch) * rounds) == turn).sortWithinPartitions(number(epoch), key)
            schema = "shard long, rows long, steps long, loss_sum double, state array<double>"
            state, rows, summed, steps = average_states(own.mapInArrow(_shard_trainer(state_bc, width, local_batch, adam), schema))
            layers, moments = unpack_state(state, net.layers)
            net = DenseNetwork(layers)
            step, seen, loss = step + steps, seen + rows, loss + summed
            state_bc.unpersist()
        val = reconstruction_errors(val_rows, net, key, width).agg(F.avg("error")).first()[0]
        history.append((epoch, loss / seen, float(val) if val is not None else float("nan")))
    return net, history
