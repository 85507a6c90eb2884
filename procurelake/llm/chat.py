"""Chat formatting as a prefix tree: shared initial turns are emitted once.

Distinct conversations are sorted by their turns, which is the depth-first
order of the tree. Each one emits a *branch*: the turns that no conversation
before it has. A branch knows its place in the stream of all tokens, the
position of its first token in the conversation, and the intervals of the
stream that its tokens attend to besides their own branch: the turns shared
with earlier branches. So a conversation is its intervals, then its branch.

A turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a
line feed. Inside roles and texts a backslash goes between ``<`` and ``|``
(one more where some are there), so a text cannot close its turn, and reading
takes it out again. The assistant's texts, and nothing else, are under the
loss mask.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.numbering import global_row_number
from ..session import saved

TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
SPAN = "array<struct<start: bigint, end: bigint>>"
RANGE = 4096


def escaped(text: str) -> str:
    """Text without control strings."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """What ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def header(role: str) -> str:
    """Start of a turn; a role keeps to one line."""
    return f"<|im_start|>{escaped(role.replace(chr(92), chr(92) * 2).replace(chr(10), chr(92) + 'n'))}\n"


def role_of(header_role: str) -> str:
    """The role that ``header`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(header_role))


@lru_cache(2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True
    return found


def _tokens(definition: str):
    """Token ids of a turn, and where its text begins and ends among them."""
    def run(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        encode = lambda parts: [e.ids for e in _tokenizer(definition).encode_batch(parts, add_special_tokens=False)]
        tail = encode(["<|im_end|>\n"])[0]
        heads, bodies = encode([header(r) for r in roles]), encode([escaped(t) for t in texts])
        return pd.DataFrame({"ids": [h + b + tail for h, b in zip(heads, bodies)], "start": [len(h) for h in heads],
                             "end": [len(h) + len(b) for h, b in zip(heads, bodies)]})
    return F.pandas_udf(run, "ids array<int>, start long, end long")


def prefix_tree(turns: DataFrame, definition: str, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text",
                loss_roles: tuple[str, ...] = ("assistant",)) -> tuple[DataFrame, DataFrame]:
    """Format conversations; returns (branches, membership).

    Branches: ``branch`` (in depth-first order), ``start`` (in the stream),
    ``position`` (of its first token), ``ids``, ``attends`` (intervals of the
    stream, in order) and ``loss`` (intervals of ``ids``). Membership:
    ``conv_id`` and ``branch``; equal conversations share one.

    ``definition`` is the JSON text of a byte-level tokenizer. Turns are
    ordered by number, then role and text; repeated turns stay. Null roles and
    texts are empty, rows without conversation id form one conversation, and
    an empty table has no branches.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    whole = (turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.md5(F.concat(
                 F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]).cast("binary")))))
    whole = saved(whole, "conversations")
    ranked = saved(global_row_number(whole.groupBy("path").agg(F.min("conv_id").alias("first"), F.first("turns").alias("turns")),
                                     [F.col("path")], "branch"), "paths")
    # A node is named by the hash of all turns up to it.
    chained = F.expr("aggregate(path, cast(array() as array<string>), (a, x) -> "
                     "concat(a, array(md5(cast(concat(coalesce(try_element_at(a, -1), ''), x) as binary)))))")
    steps = saved(ranked.select("branch", F.posexplode(F.arrays_zip(chained.alias("node"), "turns")).alias("depth", "x"))
                  .select("branch", "depth", "x.node", F.col("x.turns.role").alias("role"),
                          F.col("x.turns.text").alias("text")), "steps")
    owners = steps.groupBy("node").agg(F.min("branch").alias("owner"))
    owned = saved(steps.select("branch", "depth", "node").join(owners, "node"), "owned")
    new = owned.where("branch = owner").select("branch", "depth", "node")
    nodes = saved(new.join(steps.drop("node"), ["branch", "depth"])
                  .withColumn("t", _tokens(definition)("role", "text"))
                  .select("branch", "depth", "node", "role", "t.ids", "t.start", "t.end")
                  .withColumn("size", F.size("ids").cast("bigint")), "nodes")
    sizes = nodes.groupBy("branch").agg(F.sum("size").alias("size")).withColumn("range", F.expr(f"branch div {RANGE}"))
    up_to = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (sizes.groupBy("range").agg(F.sum("size").alias("n"))
              .withColumn("before", F.coalesce(F.sum("n").over(up_to("range")), F.lit(0))).drop("n"))
    starts = saved(sizes.withColumn("inside", F.coalesce(F.sum("size").over(up_to("range", "branch")), F.lit(0)))
                   .join(ranges, "range").select("branch", (F.col("before") + F.col("inside")).alias("start"), "size"), "starts")
    shared = (owned.where("branch <> owner").join(nodes.select("node", "size"), "node")
              .groupBy("branch", "owner").agg(F.sum("size").alias("size"))
              .join(starts.select(F.col("branch").alias("owner"), "start"), "owner")
              .groupBy("branch").agg(F.sort_array(F.collect_list(F.struct(
                  "start", (F.col("start") + F.col("size")).alias("end")))).alias("attends"),
                  F.sum("size").alias("position")))
    before = up_to("branch", "depth")
    marked = F.when(F.col("role").isin(*loss_roles), F.struct((F.col("at") + F.col("start")).alias("start"),
                                                              (F.col("at") + F.col("end")).alias("end")))
    bodies = (nodes.withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))).withColumn("loss", marked)
              .groupBy("branch").agg(F.sort_array(F.collect_list(F.struct("depth", "ids"))).alias("parts"),
                                     F.sort_array(F.collect_list("loss")).alias("loss"))
              .withColumn("ids", F.flatten("parts.ids")).drop("parts"))
    branches = (bodies.join(starts.drop("size"), "branch").join(shared, "branch", "left")
                .select("branch", "start", F.coalesce("position", F.lit(0)).alias("position"), "ids",
                        F.coalesce("attends", F.array().cast(SPAN)).alias("attends"), "loss"))
    return saved(branches, "branches"), whole.select("conv_id", "path").join(
        ranked.select("path", "branch"), "path").select("conv_id", "branch")


def conversations(branches: DataFrame) -> DataFrame:
    """Put each branch's conversation together again: ``branch``, ``ids`` and ``loss``, shared turns first."""
    own = F.struct("start", (F.col("start") + F.size("ids")).alias("end"))
    spans = branches.select(F.col("branch").alias("leaf"), F.posexplode(F.concat("attends", F.array(own))).alias("k", "s"))
    held = (spans.join(branches.select("start", "ids", "loss"), F.col("s.start") == F.col("start"))
            .withColumn("n", F.col("s.end") - F.col("s.start"))
            .select("leaf", "k", F.expr("slice(ids, 1, int(n))").alias("ids"),
                    F.expr("filter(loss, x -> x.end <= n)").alias("loss"), "n"))
    return (held.groupBy(F.col("leaf").alias("branch"))
            .agg(F.sort_array(F.collect_list(F.struct("k", "n", "ids", "loss"))).alias("parts"))
            .select("branch", F.flatten("parts.ids").alias("ids"), F.expr(
                "flatten(transform(parts, (p, i) -> transform(p.loss, x -> struct("
                "x.start + aggregate(slice(parts, 1, i), 0L, (a, q) -> a + q.n) as start, "
                "x.end + aggregate(slice(parts, 1, i), 0L, (a, q) -> a + q.n) as end))))").alias("loss")))


def _summary(definition: str):
    """Turns, text under the mask and length of formatted conversations, read from their tokens."""
    def row(branch: int, ids: np.ndarray, spans: list[dict]) -> tuple:
        decode = lambda x: _tokenizer(definition).decode(x.tolist(), skip_special_tokens=False)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        text = decode(ids)
        turns = [(role_of(r), unescaped(t)) for r, t in TURN.findall(text)]
        masked = "".join(unescaped(decode(ids[s["start"]:s["end"]])) for s in spans)
        return (branch, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(masked), digest(masked), len(text))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame(list(map(row, b["branch"], b["ids"], b["loss"])), columns=[
                "branch", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    return run


def read_back(branches: DataFrame, membership: DataFrame, definition: str) -> DataFrame:
    """A row for each conversation: its number of turns, digests of all turns and of the loss text, and lengths."""
    read = conversations(branches).mapInPandas(
        _summary(definition), "branch bigint, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
    return membership.join(read, "branch").select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "branch")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """JSON text of a byte-level tokenizer; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()
