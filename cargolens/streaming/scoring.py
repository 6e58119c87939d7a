"""Score what-if requests as they arrive."""

from pyspark.sql import DataFrame

from cargolens.plans.training import score_requests
from cargolens.plans.workspace import Workspace
from cargolens.streaming.jobs import StreamJob, build_append_job


def answer_requests(workspace: Workspace, requests_df: DataFrame) -> StreamJob:
    """Append one result per request id, using the published model as of job start."""
    job_dir = f"{workspace.root}/streams/answers"
    return build_append_job(
        score_requests(workspace, requests_df), job_dir, large_state=True
    )
