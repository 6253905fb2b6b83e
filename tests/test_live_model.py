"""Test hosted model calls with a fake URL, API key and replies. No network requests are sent."""

import io
import itertools
import json
import time
import urllib.request
from urllib.error import HTTPError

import pytest

from tests.support.faults import killed_at
from tests.support.rows import frame, typology, values
from txnscreen.operators.models import LiveModel, RateLimitedCaller, CachedModel
from txnscreen.sources.chat_client import ChatClient


def test_client_posts_the_prompt_and_returns_the_reply(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps(
                {"choices": [{"message": {"content": "TYPOLOGY: Stack"}}]}
            ).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_API_KEY", "not-a-real-key")

    assert (
        ChatClient("https://models.example/v1/chat/completions", "small")("Well?")
        == "TYPOLOGY: Stack"
    )
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "Well?"}],
        "max_tokens": 200,
        "temperature": 0.2,
    }


def test_fallback_model_is_used_only_when_rate_limited(monkeypatch):
    def fake_urlopen(request, timeout):
        body = json.loads(request.data)
        if body["model"] == "large":
            raise HTTPError(
                request.full_url,
                int(body["messages"][0]["content"]),
                "refused",
                {},
                None,
            )
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": body["model"]}}]}).encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = ChatClient(
        "https://models.example/v1/chat/completions",
        "large",
        fallback_model_name="small",
    )

    assert client("429") == "small"
    with pytest.raises(HTTPError, match="401"):
        client("401")
    with pytest.raises(HTTPError, match="429"):
        ChatClient(client.url, "large")("429")


def test_calls_are_rate_limited_and_failures_are_isolated_per_row():
    timestamps = [time.monotonic()]

    def fake_provider(prompt):
        timestamps.append(time.monotonic())
        return {"good": "fine"}[prompt]

    caller = RateLimitedCaller(fake_provider, pause_seconds=0.05)

    assert [caller(prompt) for prompt in ("good", "bad", "good")] == [
        ("fine", None),
        (None, "'bad'"),
        ("fine", None),
    ]
    assert all(
        later - earlier > 0.045 for earlier, later in itertools.pairwise(timestamps)
    )


def test_idle_time_counts_toward_rate_limit_interval(spark):
    model = LiveModel(
        lambda prompt: str(time.time()),
        frame(spark, "typologies", []),
        requests_per_minute=20,
    )
    requests = frame(
        spark,
        "txn_id bigint, transaction_text string, similarity double",
        [{"txn_id": 1}],
    )
    first_call_time = float(model.ask(requests).collect()[0].reply)
    time.sleep(1.5)
    second_call_time = float(model.ask(requests).collect()[0].reply)
    assert 2.95 < second_call_time - first_call_time < 4.4


def test_retry_after_crash_repeats_only_uncommitted_calls(spark, store, tmp_path):
    call_log = tmp_path / "asked"

    def fake_provider(prompt):
        with call_log.open("a") as file:
            file.write(prompt[-1])
        return prompt[-1].upper()

    rows = [
        {"txn_id": txn_id, "transaction_text": text}
        for txn_id, text in enumerate("abcde")
    ]
    requests = frame(
        spark, "txn_id bigint, transaction_text string, similarity double", rows
    )
    live_model = LiveModel(
        fake_provider,
        frame(spark, "typologies", [typology()]),
        60_000,
        connections=2,
        requests_per_commit=2,
    )
    cached_model = CachedModel(live_model, store.replies, run_id=1)
    with killed_at("model_replies", writes_before=1):
        cached_model.ask(requests)

    assert values(cached_model.ask(requests), "reply") == list("ABCDE")
    assert values(cached_model.ask(requests), "reply") == list("ABCDE")
    assert "".join(sorted(call_log.read_text())) == "abccdde"
