"""Multi-step workflows that write to stored tables. Every plan is safe to rerun."""
