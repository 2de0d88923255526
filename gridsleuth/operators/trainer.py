"""Data-parallel training rounds for small NumPy models over large DataFrames.

The training rows are hash-partitioned by key into at most SHARDS shards, each
made of blocks of bounded size, and materialised once.  Each round broadcasts
the current weights (and Adam moments); every shard learns its blocks one after
the other, with a few local epochs of mini-batch Adam on each, inside
``mapInPandas`` and returns its updated state and row count; one task averages
the states weighted by rows (federated averaging, McMahan et al. 2017).  So with
more rows a round takes more steps, but moves no more states and needs no more
memory.  Shards with little work share a task, as starting one takes longer than
training a few short rows; the model stays the same.  Only one model state crosses
the driver, in single precision, never rows.  Blocks sort their
rows by key and seed from (seed, round, block), so the result does not depend
on how Spark scheduled the tasks.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


#: Rows held and trained together; with SHARDS and the seed it fixes the model on any cluster.
BLOCK_ROWS = 256
#: Shards trained side by side between two averages, at most.
SHARDS = 24


def pack(state: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **state)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


@dataclass
class AdamConfig:
    lr: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    weight_decay: float = 0.0


def adam_step(params, grads, m, v, t, cfg: AdamConfig):
    """One Adam update in place (L2 weight decay added to the gradient)."""
    for k in params:
        g = grads[k] + cfg.weight_decay * params[k] if cfg.weight_decay else grads[k]
        m[k] = cfg.beta1 * m[k] + (1 - cfg.beta1) * g
        v[k] = cfg.beta2 * v[k] + (1 - cfg.beta2) * g * g
        mh = m[k] / (1 - cfg.beta1 ** t)
        vh = v[k] / (1 - cfg.beta2 ** t)
        params[k] -= cfg.lr * mh / (np.sqrt(vh) + cfg.eps)


def shard(df: DataFrame, key: str, n_shards: int, n_blocks: int = 1) -> DataFrame:
    """Rows hash-partitioned by key into ``n_shards`` shards of ``n_blocks`` blocks each, block after block, materialised once."""
    # the remainder by all blocks fixes the one by the shards, which repartition takes
    block = F.pmod(F.hash(key), F.lit(n_shards * n_blocks))
    return cut_lineage(df.withColumn("_block", block).repartition(n_shards, key).sortWithinPartitions("_block", key))


def _blocks(batches) -> Iterator[tuple[int, pd.DataFrame]]:
    """Number and rows of each block of a task; only one block is held."""
    at, held = None, []
    for pdf in batches:
        for block, rows in pdf.groupby("_block", sort=False):
            if held and block != at:
                yield at, pd.concat(held, ignore_index=True)
                held = []
            at = block
            held.append(rows)
    if held:
        yield at, pd.concat(held, ignore_index=True)


def run_round(shards: DataFrame, kernel, state: dict, cfg: AdamConfig, key: str, seed: int,
              round_no: int, local_epochs: int, batch_size: int, n_shards: int | None = None) -> tuple[dict, float, int]:
    """One averaging round; returns (new state, row-weighted training loss, rows).

    A partition may hold several of ``n_shards`` shards, one after the other; without that number it is one shard."""
    sc = shards.sparkSession.sparkContext
    b = sc.broadcast(pack(state))

    def train_shards(batches):
        for _, blocks in groupby(_blocks(batches), lambda found: found[0] % n_shards if n_shards else 0):
            yield train_shard(blocks)

    def train_shard(blocks):
        st = unpack(b.value)
        params = {k[2:]: v for k, v in st.items() if k.startswith("p_")}
        extra = {k[2:]: v for k, v in st.items() if k.startswith("s_")}
        m = {k[2:]: v for k, v in st.items() if k.startswith("m_")}
        v_ = {k[2:]: v for k, v in st.items() if k.startswith("v_")}
        t = int(st["t"][0])
        first, rows, total_loss = None, 0, 0.0
        for block, pdf in blocks:
            first = block if first is None else first
            pdf = pdf.sort_values(key, kind="mergesort").reset_index(drop=True)
            rng = np.random.default_rng([seed, round_no, block])
            data = kernel.arrays(pdf)
            n = len(pdf)
            loss_sum = 0.0
            for _ in range(local_epochs):
                order = rng.permutation(n)
                loss_sum = 0.0
                for s in range(0, n, batch_size):
                    idx = order[s:s + batch_size]
                    if len(idx) < 2 and n >= 2:
                        idx = order[max(0, s - 1):s + batch_size]
                    batch = kernel.take(data, idx)
                    loss, grads, extra = kernel.loss_and_grads(params, extra, batch, rng, train=True)
                    t += 1
                    adam_step(params, grads, m, v_, t, cfg)
                    loss_sum += loss * len(idx)
            rows += n
            total_loss += loss_sum
        out = {**{f"p_{k}": x for k, x in params.items()}, **{f"s_{k}": x for k, x in extra.items()},
               **{f"m_{k}": x for k, x in m.items()}, **{f"v_{k}": x for k, x in v_.items()},
               "t": np.array([t])}
        return pd.DataFrame({"first": [first], "n": [rows], "loss": [total_loss / rows], "state": [pack(out)]})

    out = shards.mapInPandas(train_shards, "first long, n long, loss double, state binary")
    mean = out.groupBy().applyInPandas(_average, "n long, loss double, state binary").collect()
    b.unpersist()
    if not mean:
        return state, float("nan"), 0
    new = {k: v.astype(state[k].dtype) for k, v in unpack(bytes(mean[0]["state"])).items()}
    return new, mean[0]["loss"], mean[0]["n"]


def _average(shards: pd.DataFrame) -> pd.DataFrame:
    """The shards' states, weighted by rows, as one in single precision; always added in the same order."""
    shards = shards.sort_values("first")
    total, summed = int(shards["n"].sum()), None
    for n, blob in zip(shards["n"], shards["state"]):
        st = {k: (v if k == "t" else n * v) for k, v in unpack(blob).items()}
        summed = st if summed is None else {
            k: (np.maximum(v, st[k]) if k == "t" else v + st[k]) for k, v in summed.items()}
    mean = {k: (v if k == "t" else (v / total).astype(np.float32)) for k, v in summed.items()}
    return pd.DataFrame({"n": [total], "loss": [(shards["n"] * shards["loss"]).sum() / total], "state": [pack(mean)]})


def evaluate(df: DataFrame, kernel, state: dict, key: str) -> float:
    """Row-weighted mean loss of ``state`` over ``df`` (one pass, partial sums per task)."""
    b = df.sparkSession.sparkContext.broadcast(pack(state))

    def ev(batches):
        st = unpack(b.value)
        params = {k[2:]: v for k, v in st.items() if k.startswith("p_")}
        extra = {k[2:]: v for k, v in st.items() if k.startswith("s_")}
        tot, n = 0.0, 0
        for pdf in batches:
            if len(pdf):
                data = kernel.arrays(pdf)
                loss = kernel.loss(params, extra, data)
                tot += loss * len(pdf)
                n += len(pdf)
        yield pd.DataFrame({"n": [n], "s": [tot]})

    r = df.mapInPandas(ev, "n long, s double").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    b.unpersist()
    return r["s"] / r["n"] if r["n"] else float("nan")


def measure(df: DataFrame, kernel, state: dict) -> np.ndarray:
    """The sums of ``kernel.measures`` over all rows of ``df``, in one pass; empty without rows."""
    b = df.sparkSession.sparkContext.broadcast(pack(state))

    def run(batches):
        params, extra = params_of(unpack(b.value))
        parts = [kernel.measures(params, extra, kernel.arrays(pdf)) for pdf in batches if len(pdf)]
        if parts:
            yield pd.DataFrame({"sums": [np.sum(parts, axis=0)]})

    sums = df.mapInPandas(run, "sums array<double>").select(F.posexplode("sums").alias("at", "x"))
    rows = sums.groupBy("at").agg(F.sum("x").alias("x")).collect()
    b.unpersist()
    return np.array([r["x"] for r in sorted(rows, key=lambda r: r["at"])])


def initial_state(params: dict, extra: dict | None = None) -> dict:
    st = {f"p_{k}": v for k, v in params.items()}
    st.update({f"s_{k}": v for k, v in (extra or {}).items()})
    st.update({f"m_{k}": np.zeros_like(v) for k, v in params.items()})
    st.update({f"v_{k}": np.zeros_like(v) for k, v in params.items()})
    st["t"] = np.array([0])
    return st


def params_of(state: dict) -> tuple[dict, dict]:
    return ({k[2:]: v for k, v in state.items() if k.startswith("p_")},
            {k[2:]: v for k, v in state.items() if k.startswith("s_")})


def fit(train: DataFrame, kernel, params: dict, extra: dict | None, *, key: str, rounds: int,
        cfg: AdamConfig, seed: int = 42, local_epochs: int = 1, batch_size: int = 32,
        n_shards: int | None = None, validation: DataFrame | None = None, patience: int | None = None,
        block_rows: int = BLOCK_ROWS, task_rows: int = 1, measured: list | None = None):
    """Train for up to ``rounds`` rounds; keep the state with the lowest validation loss, or training
    loss if there are no validation rows.

    A task gets the shards of about ``task_rows`` rows, or a single one that has more.
    ``measured`` gets the kernel's measures of the training and the validation rows after each round; the
    first two, loss and rows, then make up both losses.

    Returns (best state, history rows ``(epoch, train_loss, val_loss)``)."""
    n_blocks, tasks = 1, n_shards
    if not n_shards:
        rows = train.count()
        wanted = max(1, math.ceil(rows / block_rows))
        n_shards = min(wanted, SHARDS)
        n_blocks = math.ceil(wanted / n_shards)
        tasks = max(1, min(n_shards, math.ceil(rows / task_rows)))
    shards = shard(train, key, n_shards, n_blocks).coalesce(tasks)
    # Validation rows are spread the same way, so scoring them each round uses every core.
    val = shard(validation, key, n_shards).coalesce(tasks) if validation is not None else None
    state = initial_state(params, extra)
    best, best_val, since, history = state, float("inf"), 0, []
    for r in range(rounds):
        state, tr, _ = run_round(shards, kernel, state, cfg, key, seed, r, local_epochs, batch_size, n_shards)
        # Training loss: row-weighted mean over the training split during the round's last
        # local epoch (the usual epoch loss); validation loss: the averaged model on the val split.
        if measured is not None:
            sums = [measure(part, kernel, state) if part is not None else np.zeros(0) for part in (shards, val)]
            measured.append(sums)
            tr, vl = (s[0] / s[1] if len(s) else float("nan") for s in sums)
        else:
            vl = evaluate(val, kernel, state, key) if val is not None else tr
        if math.isnan(vl):      # no validation rows: the training loss decides
            val, vl = None, tr
        history.append((r + 1, tr, vl))
        if vl < best_val:
            best, best_val, since = state, vl, 0
        else:
            since += 1
            if patience is not None and since >= patience:
                break
    return best, history
