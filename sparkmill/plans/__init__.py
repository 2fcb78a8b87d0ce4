"""Named jobs: each binds readers, operators and outputs for one report."""
