"""The three layer jobs: bronze (fetch and land), silver (load), gold (report)."""
