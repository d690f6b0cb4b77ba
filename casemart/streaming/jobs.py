"""Registry of streaming jobs by name, each wired to its input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from casemart.sources.inputs import Inputs
from casemart.storage.namespace import Namespace
from casemart.streaming import activity, cases, pages

StreamJob = Callable[[Namespace, Inputs, Callable[[str], DataFrame]], DataStreamWriter]
"""Takes the target namespace, the inputs, and a function that reads an input table as a stream."""

STREAM_JOBS: dict[str, StreamJob] = {
    "page_ingest": lambda target, inputs, read_stream: pages.ingest_pages(
        target, read_stream("feed_pages")
    ),
    "pull_completion": lambda target, inputs, read_stream: pages.track_pulls(
        target, read_stream("feed_counts"), read_stream("feed_pages")
    ),
    "case_upsert": lambda target, inputs, read_stream: cases.maintain_current_cases(
        target, inputs.history, read_stream("request_changes")
    ),
    "monthly_report": lambda target, inputs, read_stream: cases.maintain_live_report(
        target, inputs.history, read_stream("request_changes"), inputs.category_map
    ),
    "status_transitions": lambda target, inputs, read_stream: cases.track_status_transitions(
        target, read_stream("request_changes")
    ),
    "new_category_alerts": lambda target, inputs, read_stream: activity.track_new_categories(
        target, inputs.history, read_stream("request_changes"), inputs.category_map
    ),
    "sliding_volume": lambda target, inputs, read_stream: activity.count_rolling_volume(
        target, read_stream("request_changes")
    ),
    "location_sessions": lambda target, inputs, read_stream: activity.detect_bursts(
        target, read_stream("request_changes")
    ),
}
