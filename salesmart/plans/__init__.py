"""Jobs: mart upkeep, composite reports and ready-made queries over a deployment."""
