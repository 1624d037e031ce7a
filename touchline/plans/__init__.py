"""Multi-step jobs: full refresh, incremental upserts."""
