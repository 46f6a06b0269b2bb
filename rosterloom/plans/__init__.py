"""The load pipeline: staging, the nine table builders and the jobs that write their results."""
