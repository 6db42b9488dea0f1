"""Joining lines that a comment, tag or quoted value runs across.

Text files arrive as one row per line.  Where a construct goes on over a line
end, its lines become one row, so that each row can be cut into tokens alone.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _look_ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add for every kind of construct whether it ends if it is open after the line; lines come last to first."""
    file_id, ends = None, None
    for batch in batches:
        later = []
        for file, exits in zip(batch["file_id"], batch["exits"]):
            if file != file_id:
                file_id, ends = file, [True] + [False] * (len(exits) - 1)
            later.append(ends)
            ends = [True] + [ends[int(state)] for state in exits[1:]]
        yield batch.assign(ends=later)


def _follow_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Carry the open construct from line to line; lines come sorted within each file."""
    file_id, state, start = None, 0, None
    for batch in batches:
        starts, states = [], []
        for file, line, exits, ends, alone in zip(*[batch[c] for c in ["file_id", "line_no", "exits", "ends", "alone"]]):
            if file != file_id:
                file_id, state = file, 0
            if state == 0:
                start = line
            state = int(exits[state])
            if not ends[state] and state <= alone:
                state = 0
            starts.append(start)
            states.append(state)
        yield pd.DataFrame({"file_id": batch["file_id"], "line_no": batch["line_no"], "start": starts, "open": states})


def join_split_lines(lines: DataFrame, open_after: Callable[[Column], Column], openers: Sequence[str],
                     alone: int = 0) -> DataFrame:
    """``file_id, line_no, text`` with the lines of each construct joined by newlines, under its first line's number.

    ``open_after(text)`` gives the kind of construct still open after a text, 0
    for none; ``openers[k - 1]`` is a text that opens kind k.  If one of
    the first ``alone`` kinds never ends, its opener is a stray character: the line
    stands alone, and reading starts anew after it. Of other constructs that never
    end only the first line is kept. So no row grows to a whole file.

    Files in which every construct ends on its line pass unchanged.  For the
    others, only the small per-line states are sorted and followed in order.
    """
    lines = lines.select("file_id", "line_no", "text")
    split_files = lines.where(open_after(F.col("text")) != 0).select("file_id").distinct()
    exits = F.array(*[open_after(F.concat(F.lit(opener), F.col("text"))) for opener in ["", *openers]])
    split = lines.join(split_files, "file_id", "left_semi")
    states = (split.select("file_id", "line_no", exits.alias("exits"), F.lit(alone).alias("alone"))
              .repartition("file_id").sortWithinPartitions("file_id", F.desc("line_no"))
              .mapInPandas(_look_ahead, "file_id long, line_no int, exits array<int>, alone int, ends array<boolean>")
              .repartition("file_id").sortWithinPartitions("file_id", "line_no")
              .mapInPandas(_follow_states, "file_id long, line_no int, start int, open int"))
    ended = states.groupBy("file_id", "start").agg((F.max_by("open", "line_no") == 0).alias("ended"))
    joined = (split.join(states, ["file_id", "line_no"]).join(ended, ["file_id", "start"])
              .where(F.col("ended") | (F.col("line_no") == F.col("start")))
              .groupBy("file_id", F.col("start").alias("line_no"))
              .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
              .select("file_id", "line_no", F.array_join("parts.text", "\n").alias("text")))
    return lines.join(split_files, "file_id", "left_anti").unionByName(joined)
