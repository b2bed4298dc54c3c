"""A test spy that wraps a web source and records its requests."""

from pathlib import Path


class SpyWeb:
    """Log each address whose response Spark actually evaluates, and optionally inject failures.

    Attributes:
        is_down: Whether fetching documents fails.
        fatal: An address that fails the job when requested.
    """

    def __init__(self, web, log_file: Path, bucket_size: int | None = None):
        self.web = web
        self.log_file = log_file
        self.bucket_size = bucket_size
        self.is_down, self.fatal = False, None
        log_file.touch()

    def requests(self) -> list[str]:
        return sorted(self.log_file.read_text().split())

    def probe(self, urls):
        return self._noted(self.web.probe(urls))

    def visit(self, addresses):
        return self._noted(self.web.visit(addresses))

    def fetch(self, addresses):
        return self._noted(self.web.fetch(addresses), fail=self.is_down)

    def tables(self):
        return self.web.tables()

    def _noted(self, responses_df, fail=False):
        log_file = self.log_file
        failing_address = self.fatal

        def log_requests(batches):
            for batch in batches:
                addresses = batch.column(0).to_pylist()
                if fail or failing_address in addresses:
                    raise ConnectionError("the fetcher is down")
                with log_file.open("a") as log:
                    log.writelines(f"{address}\n" for address in addresses)
                yield batch

        return responses_df.mapInArrow(log_requests, responses_df.schema)
