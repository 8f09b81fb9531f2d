"""Read events from the test session's Spark event log."""

import json
import re


def get_log_offset(spark, event_log_dir):
    """Flush pending events and return the event log's size in bytes."""
    spark.range(1).collect()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (log_file,) = event_log_dir.glob("[!.]*")
    return log_file.stat().st_size


def since(spark, event_log_dir, offset, event_type):
    """Yield events of the given type, starting at a byte offset."""
    get_log_offset(spark, event_log_dir)
    (log_file,) = event_log_dir.glob("[!.]*")
    with log_file.open("rb") as lines:
        lines.seek(offset)
        for line in lines:
            if re.match(
                rb'{"Event":"[\w.]*%b"' % event_type.encode(), line
            ) and line.endswith(b"\n"):
                yield json.loads(line)
