"""Multi-step jobs: snapshot builds, backfills, resumable and incremental refreshes."""
