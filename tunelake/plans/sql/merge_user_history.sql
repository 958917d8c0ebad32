-- The user dimension as a full rebuild over old and new listens gives it.
WITH listen_events AS MATERIALIZED ${lake_and_broker_listens}
SELECT * FROM ${dim_users}
