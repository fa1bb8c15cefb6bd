"""Launch site jobs: positions, proximity analysis and map layers."""
