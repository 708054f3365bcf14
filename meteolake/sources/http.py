"""Live enrichment of locations from HTTP endpoints.

Each task polls its share of the locations; the number of partitions caps
the number of concurrent requests against the service. The transport is
injected: a callable ``(url, params, timeout) -> (status, body_text)`` that
raises on network errors. The API key is passed only to the transport, never
stored in a column or an error message, and a failed call yields a row with
a NULL status and body instead of failing the job.

Repeated actions repeat requests, so a caller should write the answers once (as
the response tables) and read them back. With a folder for the record of sent
requests, a retried task does not ask a second time (see ``sent``).
"""

from datetime import datetime, timezone
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame

from meteolake.schemas import RESPONSES
from meteolake.sources.sent import SentRequests

# Current weather in metric units, and air pollution: path and extra query
# parameters of each endpoint.
ENDPOINTS = {
    "weather": ("/data/2.5/weather", {"units": "metric"}),
    "pollution": ("/data/2.5/air_pollution", {}),
}
TIMEOUT_SECONDS = 10


def get(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """The transport for live runs: one GET request."""
    try:
        with urlopen(f"{url}?{urlencode(params)}", timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8", "replace")
    except HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def fetch_endpoint(
    locations: DataFrame, endpoint: str, base_url: str, api_key: str, transport, run_ts, partitions: int = 8,
    sent: str | None = None, more_params: tuple[str, ...] = (),
) -> DataFrame:
    """One request per location to ``endpoint``; rows shaped like the stored
    response tables (response ids are the location ids of this run).

    ``sent`` names the folder that records the requests. Columns named in
    ``more_params`` are sent as query parameters of the same names."""
    path, extra = ENDPOINTS[endpoint]
    url = base_url.rstrip("/") + path

    def poll(batches):
        record = SentRequests(sent) if sent else None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                params = {"lat": row.lat, "lon": row.lon, "appid": api_key, **extra}
                params |= {name: getattr(row, name) for name in more_params}

                def ask():
                    try:
                        return transport(url, params, TIMEOUT_SECONDS)
                    except Exception:
                        return None, None

                status, body = record.once(f"{endpoint}/{row.location_id}", ask) if record else ask()
                out.append(
                    {
                        "response_id": row.location_id,
                        "location_id": row.location_id,
                        "run_ts": run_ts,
                        "fetched_at": datetime.now(timezone.utc),
                        "http_status": status,
                        "body": body,
                    }
                )
            yield pd.DataFrame(out, columns=RESPONSES.fieldNames())

    return locations.repartition(partitions, "location_id").mapInPandas(poll, RESPONSES)
