from cargolens.cli import main

raise SystemExit(main())
