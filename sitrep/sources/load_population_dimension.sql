-- The population dimension as it is.
SELECT jurisdiction, population FROM population
