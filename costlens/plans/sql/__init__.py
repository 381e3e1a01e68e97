"""Reference SQL for the jobs, in DuckDB's dialect, one ``<job>.sql`` file per job.

Each file states what its job returns over the stored tables registered as
views under their own names; the tests compare the Spark job with it. A job's
name in braces stands for that job's SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text of every ``.sql`` file in this package."""
    folder = resources.files(__name__)
    texts = {
        item.name.removesuffix(".sql"): item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda i: i.name)
        if item.name.endswith(".sql")
    }

    def whole(text: str) -> str:
        return re.sub(r"\{([a-z]\w*)\}", lambda name: whole(texts[name[1]]), text)

    return {name: whole(text) for name, text in texts.items()}
