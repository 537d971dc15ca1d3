import hashlib
import heapq
import random
import re

from subscope.llm import turn_repair

TURN = "conv_id long, turn long, role string, text string, place int"


def plain(turns):
    """Cheapest edits by a queue ordered by cost, then by initials."""
    queue = [(0, "", 0, "")]
    done = set()
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        # Only the last role and whether there is one matter later on.
        state = (i, roles[-1:])
        if state in done or not re.match("^(s?(ua)*u?)?$", roles):
            continue
        done.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", i, roles + role))
        if i < len(turns):
            initial, gone, cut = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + 5 * cut, audit + "K", i + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + 5 * cut, audit + "R", i + 1, roles + role))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(1)
    for n in [*range(8)] * 60 + [40, 90]:
        turns = [(rng.choice("suuaa x") if rng.random() < 0.95 else "", rng.random() < 0.1, rng.random() < 0.2) for _ in range(n)]
        assert turn_repair.cheapest_edits(turns) == plain(turns)


def test_a_very_long_conversation_takes_time_in_proportion():
    rng = random.Random(2)
    turns = [("ua"[(i + (rng.random() < 0.1)) % 2], rng.random() < 0.1, rng.random() < 0.1) for i in range(50_000)]
    cost, audit = turn_repair.cheapest_edits(turns)
    assert cost > 0 and len(audit) - audit.count("I") == len(turns)


def test_counts_and_repaired_turns(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 1, "user", "Hi!"), (1, 4, "assistant", "Hello. "), (1, 5, "user", "so"),
        (2, None, None, None), (2, None, "user", "\t"),
        (3, 7, "assistant", "One."), (3, None, "user", "Nought?"), (3, 9, "tool", "Two."),
        (None, 1, "user", "x" * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURN).repartition(5)
    plans = turn_repair.plan_repairs(turns).cache()
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        1: (2, 0, 1, 1, 1, 4, "KKDKD"),
        2: (0, 2, 0, 0, 1, 4, "DD"),
        3: (1, 0, 0, 0, 1, 2, "KKD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = turn_repair.apply_repairs(turns, plans)
    assert [tuple(r)[1:] for r in repaired.where("conv_id = 1").collect()] == [
        (0, "K", "system", "Be kind."), (1, "K", "user", "Hi!"), (2, "K", "assistant", "Hello. ")]
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.digest_turns(repaired).collect()}
    assert digests == {
        1: hashlib.sha256(b"system:Be kind.\nuser:Hi!\nassistant:Hello. ").hexdigest(),
        3: hashlib.sha256(b"user:Nought?\nassistant:One.").hexdigest(),
    }


def test_no_conversations(spark):
    turns = spark.createDataFrame([], TURN)
    plans = turn_repair.plan_repairs(turns)
    assert plans.collect() == [] and turn_repair.digest_turns(turn_repair.apply_repairs(turns, plans)).collect() == []
