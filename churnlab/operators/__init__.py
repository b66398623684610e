"""DataFrame transformations and model fitting, independent of where input tables are stored."""
