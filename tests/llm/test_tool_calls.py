"""Tool calls linked with results, on made-up chats."""

from __future__ import annotations

import random

from orderlake.llm import tool_calls

CALLS = ("conv_id long, call_id string, turn long, name string, arguments string, "
         "after array<string>")
RESULTS = "conv_id long, call_id string, turn long, content string"
TOOLS = {"f": {"x": "string", "y": "integer?"}}
GOOD = '{"x":"1"}'


def link(spark, calls, results):
    return tool_calls.link_tool_calls(spark.createDataFrame(calls, CALLS),
                                      spark.createDataFrame(results, RESULTS), TOOLS).collect()


def test_statuses_and_canonical_line(spark):
    found = link(spark, [
        (1, "b", 2, "f", '{"y": 1, "x": "é"}', ["a"]), (1, "a", 1, "f", GOOD, None),
        (1, "c", 7, "f", GOOD, ["d"]), (1, "d", 8, "g", "[]", ["c"]), (1, "e", 9, "f", GOOD, ["d"]),
        (2, "a", 0, "f", None, ["zz", None]), (2, "n", 1, "f", GOOD, [])],
        [(1, "b", 3, "ok"), (1, "q", 4, "lost"), (1, "a", 9, None)])
    assert [(r.conv_id, r.call_id, r.step, r.status) for r in found] == [
        (1, "a", 0, "linked"), (1, "b", 1, "linked"), (1, "q", None, "no call"),
        (1, "c", None, "cycle"), (1, "d", None, "cycle"), (1, "e", None, "cycle"),
        (2, "a", 0, "invalid"), (2, "n", 0, "no result")]
    assert found[1].line == '{"arguments":{"x":"é","y":1},"id":"b","name":"f","result":"ok"}'


def test_a_reused_id_keeps_all_calls_and_results(spark):
    found = link(spark, [
        (1, "a", 1, "f", GOOD, None), (1, "a", 1, "f", GOOD, None), (1, "a", 5, "f", '{"x":"2"}', ["a"]),
        (None, "a", 1, "f", GOOD, None), (1, None, 2, "f", GOOD, ["a"])],
        [(1, "a", 0, "early"), (1, "a", 2, "one"), (1, "a", 3, "more"), (1, "a", 5, "two"),
         (1, None, 6, "loose")])
    assert {(r.conv_id, r.call_id, r.turn, r.step, r.copies, r.status, r.line.split('"result":')[-1])
            for r in found if r.status != "no result"} == {
        (1, "a", 1, 0, 2, "linked", '"one"}'), (1, "a", 5, 1, 1, "linked", '"two"}'),
        (1, "a", 0, None, 1, "no call", '"early"}'), (1, "a", 3, None, 1, "further result", '"more"}'),
        (1, None, 6, None, 1, "no call", '"loose"}')}
    assert {(r.conv_id, r.call_id, r.step) for r in found if r.status == "no result"} == {
        (None, "a", 0), (1, None, 1)}


def test_steps_are_longest_chains_of_a_graph(spark):
    pick = random.Random(5)
    waits = {k: pick.sample(range(k), min(k, pick.choice([0, 1, 1, 1, 2, 3]))) for k in range(60)}
    waits |= {k: [k - 1] for k in range(60, 100)}
    longest: dict[int, int] = {}
    for k, others in waits.items():
        longest[k] = max((longest[other] + 1 for other in others), default=0)
    found = link(spark, [(1, str(k), k % 7, "f", GOOD, [str(other) for other in others])
                         for k, others in waits.items()], [])
    assert {int(r.call_id): r.step for r in found} == longest


def test_long_chats_take_few_rounds(spark, monkeypatch):
    rounds, gathered = [], tool_calls._gathered
    monkeypatch.setattr(tool_calls, "_gathered", lambda links: rounds.append(1) or gathered(links))
    found = link(spark, [(1, str(k), k, "f", GOOD, [str(k - back) for back in range(1, 4)])
                         for k in range(200)], [])
    assert [r.step for r in found] == list(range(200))
    assert len(rounds) < 12


def test_no_rows(spark):
    assert link(spark, [], []) == []
