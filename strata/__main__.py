from strata.plans.pipeline import main

main()
