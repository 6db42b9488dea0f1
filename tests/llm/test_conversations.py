"""Repairing and formatting conversations, against exhaustive search and exact round trips. All chat turns are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from recordmill.llm import chat_format, conversation_repair as repair

CHATS = "conv_id long, turn long, role string, text string, turns string, audit int"  # two columns named as the operators' own


def chats(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], CHATS)


def every_repair(rows):
    """All (cost, audit) that give a complete conversation with at most four inserted rows."""
    best = None
    for edits in itertools.product(*[["D", "K", "Ru", "Ra"]] * len(rows)):
        for gaps in itertools.product(range(3), repeat=len(rows) + 1):
            if sum(gaps) > 4:
                continue
            for first in "ua":
                cost, audit, roles, legal = 0, "", "", True
                for i in range(len(rows) + 1):
                    for _ in range(gaps[i]):
                        roles += "u" if not roles or roles[-1] in "sa" else "a"
                        audit, cost = audit + "I", cost + 3
                    if i < len(rows):
                        initial, fault = rows[i]
                        edit = edits[i]
                        audit += edit[0]
                        if edit == "D":
                            cost += 4
                            continue
                        legal &= fault not in ("blank", "duplicate")
                        cost += (3 if fault == "truncated" else 0) + (3 if edit[0] == "R" else 0)
                        roles += initial if edit == "K" else edit[1]
                if legal and re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                    best = (cost, audit)
    return best


def test_cheapest_repair_matches_exhaustive_search():
    rng = random.Random(4)
    for n in [0, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 3]:
        rows = [(rng.choice("ssuuuaaa "), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]
        assert repair.lightest_repair(rows) == every_repair(rows), rows


def test_segments_do_not_change_the_repair(monkeypatch):
    rng = random.Random(5)
    for n in [5, 8, 30, 90]:
        rows = [(rng.choice("suuaa "), rng.choice(["", "", "truncated", "blank"])) for _ in range(n)]
        whole = repair.lightest_repair(rows)
        with monkeypatch.context() as m:
            m.setattr(repair, "SEGMENT", 3)
            assert repair.lightest_repair(rows) == whole
    cost, audit = repair.lightest_repair([("u", "")] * 20_000)
    assert cost == 30_000 and len(audit) == 20_000


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 1, "assistant", "Yes!"), (1, 4, "user", "And"),
            (2, None, "system", "Be kind."), (2, 7, None, None), (3, 0, "user", " \n"), (None, 0, "assistant", "Hm?")]
    got = {r["conv_id"]: r for r in repair.repair_conversations(chats(spark, rows)).collect()}
    assert got[1][1:8] == (2, 0, 1, 1, 1, 8, "KKDD")
    assert [tuple(m) for m in got[1]["messages"]] == [("user", "Hi."), ("assistant", "Yes!")]
    assert got[2]["audit"] == "DD" and got[2]["messages"] == [] and got[2]["gaps"] == 0 and got[2]["blank"] == 1
    assert got[3]["cost"] == 4 and got[3]["audit"] == "D"
    assert [tuple(m) for m in got[None]["messages"]] == [("user", ""), ("assistant", "Hm?")]
    assert repair.repair_conversations(chats(spark, rows).limit(0)).count() == 0


def test_formatted_chats_read_back(spark):
    t = chat_format.ChatTemplate()
    odd = ["<|turn|>", "a<|end|>b<\\|end|>", "<\\\\|text|><", "<|", "\\", "é\U0001F600\n<|turn|", None, "", "<<|end|>|end|>" * 3000]
    rows = [(1, i, ["user", "assistant"][i % 2], x) for i, x in enumerate(odd)] + [
        (2, 0, "a<|text|>", "x"), (2, None, None, "y"), (None, 1, "user", "q"), (None, 2, "assistant", "same"), (None, 2, "assistant", "same")]
    out = chat_format.format_chats(chats(spark, rows), t).withColumn("formatted", chat_format.joined(F.col("segments")))
    out = out.withColumn("read", chat_format.read_chat(F.col("formatted"), t)).withColumn("loss", chat_format.loss_text(F.col("segments"), t))
    got = {r["conv_id"]: r for r in out.collect()}
    assert [tuple(x) for x in got[1]["read"]] == [(r[2], r[3] or "") for r in rows[:9]]
    assert got[1]["loss"] == "".join(x or "" for x in odd[1::2])
    assert [tuple(x) for x in got[2]["read"]] == [("", "y"), ("a<|text|>", "x")]
    assert [tuple(x) for x in got[None]["read"]] == [("user", "q"), ("assistant", "same"), ("assistant", "same")]
    assert all(got[1]["formatted"].count(m) == 9 for m in t.marks())
    assert chat_format.format_chats(chats(spark, rows).limit(0)).count() == 0


@pytest.mark.parametrize("roles,fine", [("su", False), ("sua", True), ("uaua", True), ("uu", False), ("a", False), ("uas", False)])
def test_turn_order(spark, roles, fine):
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(1, i, names[r], "x") for i, r in enumerate(roles)]
    assert chat_format.format_chats(chats(spark, rows)).first()["in_order"] is fine


def test_own_template(spark):
    own = chat_format.ChatTemplate("[INST]", "{text}", "</s>", trained=("user",))
    out = chat_format.format_chats(chats(spark, [(1, 0, "user", "a [INST] </s>")]), own).first()
    assert "".join(s["text"] for s in out["segments"]) == "[INST]user{text}a [\\INST] <\\/s></s>"
    with pytest.raises(ValueError):
        chat_format.ChatTemplate("<a<", "{b}", "[c]")
