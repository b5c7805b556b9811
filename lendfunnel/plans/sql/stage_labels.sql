SELECT *
FROM (VALUES (0, '0.ERROR'), (1, '1.ADMIN'), (2, '2.ONBOARDING'), (3, '3.SIMULADOR'),
             (4, '4.RYC'), (5, '5.CONGRATS')) AS t(step, stage)
