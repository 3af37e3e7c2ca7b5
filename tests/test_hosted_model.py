"""The models, prompts, responses and API key in these tests are fake. No external requests are made."""

import io
import json
import uuid
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from flintwork.operators.conversion.hosted_model import HostedModel, run_batch_inference
from flintwork.plans import live_model
from flintwork.sources.chat_endpoint import ChatEndpoint
from tests.awkward_tables import at, marker
from tests.support import assert_rows_equal, make_dataframe, write_tables


def make_recording_model(calls_dir, model_fn):
    """Build a model that records each call in its own file, because calls run in other processes."""
    calls_dir.mkdir()

    def record_call(prompt):
        (calls_dir / uuid.uuid4().hex).write_text(prompt)
        return model_fn(prompt)

    return HostedModel(record_call, attempts=2, first_pause_seconds=0)


def read_recorded_calls(calls_dir):
    return sorted(path.read_text() for path in calls_dir.iterdir())


def test_deduplicates_prompts_and_retries_only_failures(spark, tmp_path):
    def fail_on_b(prompt):
        yield prompt
        if prompt == "b":
            raise TimeoutError("busy")
        yield None

    prompts_df = make_dataframe(spark, enumerate("aaab"), "id int, prompt string")
    cache_dir = str(tmp_path / "answers")
    successful_rows = [(i, ["a", None], None) for i in range(3)]

    first_run_df = run_batch_inference(
        prompts_df, make_recording_model(tmp_path / "first", fail_on_b), cache_dir
    )
    for _ in range(2):
        assert_rows_equal(
            first_run_df, [*successful_rows, (3, None, "TimeoutError: busy")]
        )
    assert read_recorded_calls(tmp_path / "first") == ["a", "b", "b"]

    assert_rows_equal(
        run_batch_inference(
            prompts_df, make_recording_model(tmp_path / "second", str.upper), cache_dir
        ),
        [*successful_rows, (3, ["B"], None)],
    )
    assert read_recorded_calls(tmp_path / "second") == ["b"]


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)

    def flaky_model(prompt):
        if len(delays) < 3:
            raise ConnectionError
        return prompt

    assert HostedModel(flaky_model, attempts=5).answer("x") == (["x"], None)
    assert delays == [1, 2, 4]


def test_conversion_end_to_end(spark, tmp_path):
    def fake_model(prompt):
        if "<available_snippets>" in prompt:
            return (
                ['{"selected_', 'snippets": ["Sum"]}']
                if "add up" in prompt
                else "no idea"
            )
        return (
            "<code>```python\n"
            + ("total()" if "total()" in prompt else "pass")
            + "\n```</code>"
        )

    tables_dir = write_tables(
        tmp_path,
        snippet_files=[
            (
                1,
                "a.py",
                f"{marker('Sum', 'x')}\ntotal()\n{marker('Sort', 'x')}\norder()",
            )
        ],
        requests=[
            (1, 1, at(0), "add up"),
            (2, 1, at(0), "something else"),
            (3, 1, at(0), ""),
        ],
        model_replies=[
            (2, "selection", 0, at(0), '{"selected_snippets": ["Sum", "Sort"]}')
        ],
    )
    hosted_model = HostedModel(fake_model)
    selections_df = live_model.model_snippet_choice(spark, tables_dir, hosted_model)
    assert_rows_equal(
        selections_df, [(1, 0, "Sum", True, None), (2, None, None, False, None)]
    )
    from_recorded_selections_df = live_model.model_code_generation(
        spark, tables_dir, hosted_model
    )
    assert_rows_equal(
        from_recorded_selections_df, [(1, 0, "pass", None), (2, 2, "total()", None)]
    )
    converted_df = live_model.model_conversion(spark, tables_dir, hosted_model)
    assert_rows_equal(
        converted_df,
        [(1, 1, "total()", None, True, None), (2, 0, "pass", None, False, None)],
    )


def test_result_reports_selection_error(spark, tmp_path):
    def fake_model(prompt):
        if "<available_snippets>" in prompt:
            raise TimeoutError("busy")
        return "pass"

    tables_dir = write_tables(
        tmp_path, snippet_files=[], requests=[(1, 1, at(0), "anything")]
    )
    converted_df = live_model.model_conversion(
        spark, tables_dir, HostedModel(fake_model, attempts=1)
    )
    assert_rows_equal(
        converted_df.select("code", "parsed", "selection_error"),
        [("pass", False, "TimeoutError: busy")],
    )


def test_cached_responses_are_not_shared_between_models(spark, tmp_path):
    prompts_df = make_dataframe(spark, [("Hi",)], "prompt string")
    for model_fn in str.upper, str.lower:
        assert_rows_equal(
            run_batch_inference(
                prompts_df, HostedModel(model_fn, model_fn.__name__), str(tmp_path)
            ),
            [([model_fn("Hi")], None)],
        )


def test_failed_job_preserves_completed_batches(spark, tmp_path):
    def fail_task_from_30th_call(prompt):
        return [prompt if len(list((tmp_path / "first").iterdir())) < 30 else object()]

    prompts_df = make_dataframe(spark, [(str(i),) for i in range(40)], "prompt string")
    cache_dir = str(tmp_path / "answers")
    failing_model = replace(
        make_recording_model(tmp_path / "first", fail_task_from_30th_call),
        calls_per_slice=10,
        tasks=1,
    )
    with pytest.raises(PythonException):
        run_batch_inference(prompts_df, failing_model, cache_dir)
    assert (
        run_batch_inference(
            prompts_df, make_recording_model(tmp_path / "second", str), cache_dir
        ).count()
        == 40
    )
    assert len(read_recorded_calls(tmp_path / "second")) < 30


def test_chat_endpoint_request_and_response(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(
            json.dumps({"choices": [{"message": {"content": "hello"}}]}).encode()
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    endpoint = ChatEndpoint(
        "https://models.example.com/chat/completions", "small", "MODEL_KEY"
    )
    assert endpoint("hi") == "hello"
    assert json.loads(sent_requests[0].data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "hi"}],
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert "made-up-key" not in repr(endpoint)
