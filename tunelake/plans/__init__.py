"""The star schema: its dimensions, facts and wide view, and the jobs that build and refresh them."""
