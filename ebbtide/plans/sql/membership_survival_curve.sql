WITH durations AS (
    SELECT if(spell_no = 1, 'first', 'returning') AS spell_kind,
        (least(spell_end, DATE '2017-03-31') - spell_start)::INTEGER AS duration_days,
        count(*) FILTER (spell_end + 30 <= DATE '2017-03-31') AS lost,
        count(*) FILTER (spell_end + 30 > DATE '2017-03-31') AS censored
    FROM $subscription_spells
    WHERE spell_start <= DATE '2017-03-31'
    GROUP BY ALL
)
SELECT spell_kind, duration_days, at_risk, lost, censored,
    product(1 - lost / at_risk) OVER (PARTITION BY spell_kind ORDER BY duration_days) AS survival
FROM (
    SELECT *, (
        SELECT sum(longer.lost + longer.censored) FROM durations longer
        WHERE longer.spell_kind = this.spell_kind AND longer.duration_days >= this.duration_days
    )::BIGINT AS at_risk
    FROM durations this
)
