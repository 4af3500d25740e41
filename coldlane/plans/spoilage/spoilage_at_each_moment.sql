WITH exposure AS ${state_at_each_moment}
SELECT * FROM ${scored_exposure}
