-- Uses: cohort_estimates
WITH quarters AS (
    SELECT *, try_cast(cohort AS DATE) AS quarter_start FROM cohort_estimates WHERE basis = 'year to quarter'
)
SELECT this.product_id, this.quarter_start, this.elasticity, this.estimation_confidence, this.elasticity_class,
       earlier.elasticity AS previous_elasticity, this.elasticity_class <> earlier.elasticity_class AS class_changed
FROM quarters AS this
LEFT JOIN quarters AS earlier
  ON earlier.product_id = this.product_id AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start
