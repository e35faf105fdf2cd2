"""Publication that breaks off and goes on; the batches are made up."""

import pytest

from waterline.plans.publication import publish_pending, read_ledger


def _outbox(spark, folder, batches):
    rows = spark.range(1, batches + 1).selectExpr("int(id) AS batch_id", "10 AS record_count", "binary(string(id)) AS value")
    rows.repartition(3).write.parquet(f"{folder}/outbox")
    return f"{folder}/outbox", f"{folder}/ledger"


@pytest.mark.parametrize("fails_at", [1, 2, 4])
def test_a_restart_sends_only_the_rest(spark, scratch, fails_at):
    outbox, ledger = _outbox(spark, scratch, 25)
    sent = []

    def send(messages):
        if len(sent) == fails_at - 1:
            raise ConnectionError("no broker")
        sent.append([r.batch_id for r in messages.collect()])

    with pytest.raises(ConnectionError):
        publish_pending(spark, outbox, ledger, send, portion=7, retries=0)
    first = {b for part in sent for b in part}
    assert {r.batch_id for r in read_ledger(spark, ledger).collect()} == first == set(range(1, 7 * (fails_at - 1) + 1))
    rest = []
    assert publish_pending(spark, outbox, ledger, lambda m: rest.extend(r.batch_id for r in m.collect()), portion=10) == 25 - len(first)
    assert sorted(rest) == sorted(set(range(1, 26)) - first)
    rows = read_ledger(spark, ledger).collect()
    assert len(rows) == 25 and all(bytes(r.value) == str(r.batch_id).encode() for r in rows)
    assert publish_pending(spark, outbox, ledger, lambda m: pytest.fail("nothing is left to send")) == 0


def test_a_failed_send_is_tried_three_more_times(spark, scratch):
    outbox, ledger = _outbox(spark, scratch, 3)
    tries = []

    def send(messages):
        tries.append(messages.count())
        if len(tries) < 4:
            raise ConnectionError("no broker")

    assert publish_pending(spark, outbox, ledger, send) == 3 and tries == [3] * 4
    assert read_ledger(spark, ledger).count() == 3


def test_only_portions_sent_in_part_are_joined_with_the_ledger(spark, scratch, capsys):
    outbox, ledger = _outbox(spark, scratch, 30)
    acknowledged = spark.read.parquet(outbox).where("batch_id <= 12 OR batch_id = 25")
    acknowledged.selectExpr("batch_id", "record_count", "value", "1 AS run").write.parquet(ledger)
    sent, joined = [], []

    def send(messages):
        messages.explain()
        joined.append("Join" in capsys.readouterr().out)
        sent.append(sorted(r.batch_id for r in messages.collect()))

    assert publish_pending(spark, outbox, ledger, send, portion=10) == 17
    assert sent == [list(range(13, 23)), [23, 24, *range(26, 31)]]
    assert joined == [False, True]
