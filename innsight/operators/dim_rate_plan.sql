-- Reference result of dim_rate_plan, over the definitions in model_reference.sql.
SELECT DISTINCT rate_plan AS rate_plan_code FROM stg
