from wickline.cli import discover_jobs, main
from wickline.llm import queries

main(available=discover_jobs([queries]))
