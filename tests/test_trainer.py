"""Training rounds: every row is learned from, and more rows bring no more model states."""

import numpy as np
import pandas as pd

from gridsleuth.operators import trainer


class Mean:
    """Learns the mean of column ``x``; its loss is the squared distance of a batch from it."""

    def arrays(self, pdf):
        assert len(pdf) < 40        # a block at a time, whatever the number of rows
        return {"x": pdf["x"].to_numpy(float)}

    def take(self, data, idx):
        return {"x": data["x"][idx]}

    def loss_and_grads(self, params, extra, batch, rng, train=True):
        gap = params["w"] - batch["x"].mean()
        return float(gap[0] ** 2), {"w": 2 * gap}, {"seen": extra["seen"] + len(batch["x"])}

    def loss(self, params, extra, data):
        return float(np.square(params["w"] - data["x"]).mean())


def test_many_rows_make_blocks_and_not_shards(spark):
    rows = spark.range(1000).selectExpr("id as k", "cast(3 as double) as x")
    shards = trainer.shard(rows, "k", trainer.SHARDS, 5)
    assert shards.rdd.getNumPartitions() == trainer.SHARDS
    start = trainer.initial_state({"w": np.zeros(1)}, {"seen": np.zeros(1)})
    state, loss, n = trainer.run_round(shards, Mean(), start, trainer.AdamConfig(lr=0.01), "k", 1, 0, 1, 40)
    per_shard = np.array([len(p) for p in shards.select("k").rdd.glom().collect()])
    assert n == 1000 and np.isclose(state["s_seen"][0], np.square(per_shard).sum() / 1000)
    assert 0 < loss < 9 and state["p_w"][0] > 0.03       # one step moves it by 0.01: shards learn on from block to block


def test_fit_bounds_the_number_of_shards(spark, monkeypatch):
    asked, shard = [], trainer.shard
    monkeypatch.setattr(trainer, "shard", lambda df, key, n, blocks=1: asked.append((n, blocks)) or shard(df, key, n, blocks))
    rows = spark.range(1000).selectExpr("id as k", "cast(3 as double) as x")
    best, history = trainer.fit(rows, Mean(), {"w": np.zeros(1)}, {"seen": np.zeros(1)}, key="k", rounds=2,
                                cfg=trainer.AdamConfig(lr=0.01), block_rows=10)
    assert asked == [(trainer.SHARDS, 5)] and history[1][1] < history[0][1]


def test_shards_that_share_a_task_give_the_same_model(spark):
    rows = spark.range(600).selectExpr("id as k", "cast(id % 7 as double) as x")
    shards = trainer.shard(rows, "k", 8, 3)
    start = trainer.initial_state({"w": np.zeros(1)}, {"seen": np.zeros(1)})
    learn = lambda df: trainer.run_round(df, Mean(), start, trainer.AdamConfig(lr=0.01), "k", 1, 0, 1, 10, 8)
    (apart, *told), (packed, *same) = learn(shards), learn(shards.coalesce(2))
    assert told == same and all((apart[k] == packed[k]).all() for k in apart)


def test_few_short_rows_take_few_tasks(spark, monkeypatch):
    tasks, run_round = [], trainer.run_round
    monkeypatch.setattr(trainer, "run_round", lambda df, *a: tasks.append(df.rdd.getNumPartitions()) or run_round(df, *a))
    rows = spark.range(600).selectExpr("id as k", "cast(3 as double) as x")
    trainer.fit(rows, Mean(), {"w": np.zeros(1)}, {"seen": np.zeros(1)}, key="k", rounds=1, cfg=trainer.AdamConfig(lr=0.01),
                block_rows=20, task_rows=250)
    assert tasks == [3]


def test_a_state_takes_four_bytes_a_number_on_its_way_to_the_driver():
    state = trainer.initial_state({"w": np.arange(50_000) / 7})
    shards = pd.DataFrame({"first": [1, 0], "n": [3, 1], "loss": [2.0, 6.0], "state": [trainer.pack(state)] * 2})
    mean = trainer._average(shards).iloc[0]
    assert mean["loss"] == 3 and len(mean["state"]) < 3 * 50_000 * 4 + 5000
    assert np.allclose(trainer.unpack(mean["state"])["p_w"], state["p_w"], rtol=1e-6)
