"""Check the raw tables of a folder: ``python -m retail_insight.validate FOLDER`` ends with status 1 if one fails."""

from __future__ import annotations

import sys

from .operators.quality import all_ok
from .plans.pipeline import validate
from .session import build_session


def main(folder: str) -> int:
    report = validate(build_session("validate"), folder)
    report.show(truncate=False)
    return 0 if all_ok(report) else 1


if __name__ == "__main__":
    sys.exit(main(sys.argv[1]))
